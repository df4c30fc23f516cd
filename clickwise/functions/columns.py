"""Type conforming expressions for categorical and numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwise.spec import MISSING_TOKEN


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def categorical_text(c) -> Column:
    """A categorical as text: integers in plain decimal, text unchanged, null as "missing".

    An integer-typed column and a text column holding the same number give the
    same text, so the hashed feature does not depend on how the value arrived.
    """
    return F.coalesce(_as_col(c).cast("string"), F.lit(MISSING_TOKEN))


def numeric_double(c) -> Column:
    """A numeric attribute as double; nulls and unreadable text stay null."""
    return _as_col(c).try_cast("double")


def strict_int(c) -> Column:
    """Text that is an optional sign and digits (white space around ignored) as int.

    Anything else, such as '1.5', '' or 'abc', and values outside the int range
    become null rather than an error.
    """
    t = F.regexp_replace(_as_col(c).cast("string"), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
