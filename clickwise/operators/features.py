"""Hashed categoricals and the model's feature vector.

Categoricals are hashed with MLlib's ``FeatureHasher``: each prepared text
value adds 1.0 at slot ``murmur3_x86_32("name=value", seed 42) mod B`` (the
remainder taken non-negative), collisions add, so no vocabulary pass over the
data is needed and the width stays fixed whatever the cardinality. The
assembled vector is hashed block, C14..C21, hour_of_day, day_of_week.

Vectors stay sparse end to end. To report slots and values as plain arrays
a vector is unwrapped into its storage struct, so nothing leaves the JVM and
a 262,144-wide vector is never densified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import categorical_text
from clickwise.operators.prepare import complete_features, prepare_impressions
from clickwise.spec import CATEGORICAL_COLS, DEFAULT_HASH_BINS, NUMERIC_COLS, TIME_FEATURE_COLS

HASHED_COL = "hashed"
FEATURES_COL = "features"

# Widths compared when choosing the number of hash bins.
COLLISION_WIDTHS = (4096, 65536, 131072, 262144, 524288)


def hasher(hash_bins: int = DEFAULT_HASH_BINS, cols: Sequence[str] = CATEGORICAL_COLS) -> FeatureHasher:
    """The categorical hasher stage; input columns must be prepared text."""
    return FeatureHasher(inputCols=list(cols), outputCol=HASHED_COL, numFeatures=int(hash_bins))


def assembler(further: Sequence[str] = ()) -> VectorAssembler:
    """Hashed block, the eight numerics, hour_of_day and day_of_week, then ``further`` inputs.

    Invalid (null) numerics are kept as NaN; callers drop or null out such
    rows with ``complete_features`` so the policy is explicit.
    """
    return VectorAssembler(
        inputCols=[HASHED_COL, *NUMERIC_COLS, *TIME_FEATURE_COLS, *further],
        outputCol=FEATURES_COL,
        handleInvalid="keep",
    )


class VectorWidth(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keep only the width in a vector column's ML metadata.

    ``VectorAssembler`` describes every slot of its output in the column
    metadata; for a hashed block of 262,144 slots that is megabytes carried
    by every plan, task and schema that touches the column. Downstream
    stages need only the width, so this stage replaces the description with
    ``num_attrs`` alone.
    """

    width = Param(Params._dummy(), "width", "number of slots of the vector", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, width: int | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        c = self.getInputCol()
        meta = {"ml_attr": {"num_attrs": int(self.getOrDefault(self.width))}}
        return dataset.withColumn(c, F.col(c).alias(c, metadata=meta))


def feature_width(hash_bins: int) -> int:
    """Width of the model input: hashed block, eight numerics, two time features."""
    return int(hash_bins) + len(NUMERIC_COLS) + len(TIME_FEATURE_COLS)


def compact_features(hash_bins: int, further: Sequence[str] = ()) -> VectorWidth:
    return VectorWidth(inputCol=FEATURES_COL, width=feature_width(hash_bins) + len(further))


def with_vector_entries(df: DataFrame, vector: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus size, slots and values of a vector column's nonzero entries.

    The vector is unwrapped once in its own projection (Spark does not inline a
    costly expression that is used several times), then read twice. Sparse
    vectors from the hasher and the assembler store nonzero entries only;
    dense ones are turned into (position, value) pairs filtered to nonzero.
    """
    parsed = df.select(*keep, F.unwrap_udt(F.col(vector)).alias("_v"))
    v = F.col("_v")
    dense = v["type"] == 1
    positions = F.filter(F.sequence(F.lit(0), F.size(v["values"]) - 1), lambda i: v["values"][i] != 0)
    return parsed.select(
        *keep,
        F.when(dense, F.size(v["values"])).otherwise(v["size"]).cast("int").alias("size"),
        F.when(dense, positions).otherwise(v["indices"]).cast("array<int>").alias("slots"),
        F.when(dense, F.filter(v["values"], lambda x: x != 0)).otherwise(v["values"]).cast("array<double>").alias("values"),
    )


def with_categorical_text(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLS) -> DataFrame:
    return df.withColumns({c: categorical_text(c) for c in cols})


def hash_categoricals(df: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """id, slots and values of the hashed categorical counts of every row."""
    hashed = hasher(hash_bins).transform(with_categorical_text(df.select("id", *CATEGORICAL_COLS)))
    return with_vector_entries(hashed, HASHED_COL, ["id"]).select("id", "slots", "values")


def feature_vectors(df: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """id, size, slots and values of each complete row's model input vector.

    The entries are those of the assembled vector (hashed block, then
    C14..C21 at ``B..B+7``, hour_of_day at ``B+8``, day_of_week at ``B+9``,
    nonzero entries only), built from the hashed entries and the ten dense
    columns with array functions, so no assembled vector is materialised.
    Rows with a null numeric or time feature are left out.
    """
    dense_cols = [*NUMERIC_COLS, *TIME_FEATURE_COLS]
    prepared = prepare_impressions(df).where(complete_features()).select("id", *CATEGORICAL_COLS, *dense_cols)
    hashed = with_vector_entries(hasher(hash_bins).transform(prepared), HASHED_COL, ["id", *dense_cols])
    tail = F.filter(
        F.array(*[
            F.struct(F.lit(int(hash_bins) + i).alias("i"), F.col(c).cast("double").alias("x"))
            for i, c in enumerate(dense_cols)
        ]),
        lambda t: t["x"] != 0,
    )
    return hashed.select(
        "id",
        F.lit(feature_width(hash_bins)).alias("size"),
        F.concat(F.col("slots"), F.transform(tail, lambda t: t["i"])).alias("slots"),
        F.concat(F.col("values"), F.transform(tail, lambda t: t["x"])).alias("values"),
    )


def assembled_vectors(df: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """The same entries taken from the model's own assembled vector (slower; for checks)."""
    prepared = prepare_impressions(df).where(complete_features())
    vectors = compact_features(hash_bins).transform(assembler().transform(hasher(hash_bins).transform(prepared)))
    return with_vector_entries(vectors, FEATURES_COL, ["id"])


def distinct_features(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLS) -> DataFrame:
    """Distinct (column_name, value) pairs of the prepared categoricals.

    Built by expanding each row to one row per column inside the scan task;
    partial aggregation then collapses repeats before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), categorical_text(c).alias("value")) for c in cols])
    return df.select(F.inline(pairs)).distinct()


def feature_slots(features: DataFrame, hash_bins: int, cols: Sequence[str] = CATEGORICAL_COLS) -> DataFrame:
    """Add ``slot``: the hashed slot of each (column_name, value) pair at a width.

    Each pair becomes a wide row with only its own column set, so one
    FeatureHasher pass (nulls are skipped by the hasher) hashes the pair
    exactly as it is hashed inside an impression's vector.
    """
    wide = features.select(
        "column_name", "value",
        *[F.when(F.col("column_name") == c, F.col("value")).alias(c) for c in cols],
    )
    hashed = hasher(hash_bins, cols).transform(wide)
    entries = with_vector_entries(hashed, HASHED_COL, ["column_name", "value"])
    return entries.select("column_name", "value", F.col("slots")[0].alias("slot"))


def hash_bin_collisions(df: DataFrame, widths: Sequence[int] = COLLISION_WIDTHS) -> DataFrame:
    """Per width: distinct features, occupied slots and slots shared by two or more.

    Features are hashed once at the widest width; a narrower width that
    divides it takes the remainder (h mod W mod B = h mod B when B divides
    W), so the data is hashed in one pass. Other widths get their own pass.
    """
    widths = sorted({int(b) for b in widths})
    widest = widths[-1]
    features = distinct_features(df)
    base = feature_slots(features, widest).select(F.col("slot").cast("long").alias("slot_w"))
    nested = [b for b in widths if widest % b == 0]
    per_width = base.select(
        F.explode(F.array(*[F.struct(F.lit(b).alias("hash_bins"), (F.col("slot_w") % b).alias("slot")) for b in nested])).alias("p")
    ).select("p.hash_bins", "p.slot")
    for b in widths:
        if b not in nested:
            extra = feature_slots(features, b).select(F.lit(b).alias("hash_bins"), F.col("slot").cast("long"))
            per_width = per_width.unionByName(extra)
    per_slot = per_width.groupBy("hash_bins", "slot").agg(F.count(F.lit(1)).alias("n"))
    return per_slot.groupBy("hash_bins").agg(
        F.sum("n").cast("long").alias("features"),
        F.count(F.lit(1)).alias("occupied"),
        F.count_if(F.col("n") >= 2).alias("shared"),
    ).select(F.col("hash_bins").cast("int"), "features", "occupied", "shared")
