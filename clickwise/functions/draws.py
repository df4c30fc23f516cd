"""Reproducible per-key random draws.

A draw is the first 8 hex digits of ``md5(salt:seed:key)`` over 2^32, so it
depends only on the key, the seed and the purpose (salt). The same key gets
the same draw however the data is partitioned or laid out in files, which
makes sampling and splitting reproducible and lets a keyed filter run before
any shuffle. DuckDB computes the identical value, which the tests rely on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
TRIAL_SALT = "trial"


def keyed_uniform(key, seed: int, salt: str) -> Column:
    """Uniform draw in [0, 1) determined by (salt, seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
