"""Category drift does not fade as tables grow."""

import pytest
from pyspark.sql import functions as F

from clickwise.operators.ctr import category_drift
from clickwise.spec import CATEGORICAL_COLS


@pytest.mark.parametrize("rows", [100_000, 1_500_000])
def test_disjoint_values_drift_at_any_size(spark, rows):
    table = lambda side: spark.range(rows).select(
        *(F.concat(F.lit(side), "id").alias(c) if c == "device_ip" else F.lit("same").alias(c) for c in CATEGORICAL_COLS)
    )
    psi = {r.column_name: r.psi for r in category_drift(table("a"), table("b")).collect()}
    assert psi["device_ip"] > 0.5 and abs(psi["site_id"]) < 1e-9
