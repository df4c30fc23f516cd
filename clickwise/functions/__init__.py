"""Column expressions shared by every job (JVM-side, codegen friendly)."""

from clickwise.functions.columns import (
    categorical_text,
    numeric_double,
    strict_int,
)
from clickwise.functions.draws import keyed_uniform
from clickwise.functions.timefeat import (
    day_of_week_sunday_first,
    hour_of_day,
    hour_of_day_modulo,
    iso_day_of_week,
    parse_hour_stamp,
)

__all__ = [
    "categorical_text",
    "numeric_double",
    "strict_int",
    "keyed_uniform",
    "parse_hour_stamp",
    "hour_of_day",
    "day_of_week_sunday_first",
    "iso_day_of_week",
    "hour_of_day_modulo",
]
