"""The click model: training rows, fitting, evaluation and scoring.

Training and scoring share one preparation path (``prepare_impressions``),
which is also the first stage of every fitted model, so a row gets the same
feature vector on both sides and a saved model scores raw rows on its own:
categoricals are always text (integers in plain decimal), nulls are
"missing", numerics are doubles, and weekdays run Sunday 1 to Saturday 7
unless the model was trained with Monday-first weekdays.

Plan shape of the training rows, the only part that scans the whole log:

1. keyed sample on ``id`` (a pure function of the key, so it runs inside the
   scan before any shuffle and commutes with the dedupe);
2. latest row per id (one hash shuffle of the sampled rows only);
3. projection of the prepared columns, label filter, complete-feature filter
   and the keyed train/validation side;
4. written once to the shared workspace. Counting, fitting (many passes) and
   evaluation then read those files instead of rescanning the log.

Fitting is MLlib's distributed L-BFGS/OWL-QN: each iteration is one tree
aggregation of the gradient (width ``hash_bins + 10``) over the cached
training instances.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.auc import roc_auc
from clickwise.operators.balance import OneClassError
from clickwise.operators.dedupe import latest_per_key
from clickwise.operators.features import FEATURES_COL, assembler, compact_features, hasher
from clickwise.operators.prepare import PrepareImpressions, complete_features, filter_label, prepare_impressions
from clickwise.operators.sampling import sample_rows, side_column
from clickwise.session import stage_table
from clickwise.spec import (
    DEFAULT_HASH_BINS,
    DEFAULT_MAX_ITER,
    DEFAULT_REG_PARAM,
    DEFAULT_SAMPLE_FRACTION,
    DEFAULT_SEED,
    NUMERIC_COLS,
    TIME_FEATURE_COLS,
    TRIAL_DEFAULTS,
)

WEIGHT_COL = "weight"

ROWS_PER_PART = 1_250_000  # training rows that one task reads in each pass of the optimiser


@dataclass(frozen=True)
class ModelSettings:
    """Settings of one training run."""

    hash_bins: int = DEFAULT_HASH_BINS
    reg_param: float = DEFAULT_REG_PARAM
    elastic_net: float = 0.0
    max_iter: int = DEFAULT_MAX_ITER
    sample_fraction: float | None = DEFAULT_SAMPLE_FRACTION
    seed: int = DEFAULT_SEED
    aggregation_depth: int = 2
    weighted: bool = True
    week_start: str = "sunday"

    @staticmethod
    def for_trial(config: dict | None) -> ModelSettings:
        """Settings of a sweep trial: the logged config, defaults where it lacks a value."""
        config = config or {}

        def pick(name):
            v = config.get(name)
            return TRIAL_DEFAULTS[name] if v is None else v

        return ModelSettings(
            hash_bins=int(pick("hash_bins")),
            reg_param=float(pick("regParam")),
            elastic_net=float(pick("elasticNetParam")),
            max_iter=int(pick("maxIter")),
            sample_fraction=float(pick("sample_fraction")),
            seed=int(pick("seed")),
        )

    def as_config(self) -> dict:
        """The resolved settings under their logged names."""
        return {
            "hash_bins": int(self.hash_bins),
            "regParam": float(self.reg_param),
            "elasticNetParam": float(self.elastic_net),
            "maxIter": int(self.max_iter),
            "sample_fraction": None if self.sample_fraction is None else float(self.sample_fraction),
            "seed": int(self.seed),
        }

    def with_values(self, **kw) -> ModelSettings:
        return replace(self, **kw)


def logistic_regression(settings: ModelSettings) -> LogisticRegression:
    """The weighted, penalised logistic regression of a run."""
    params = dict(
        featuresCol=FEATURES_COL,
        labelCol="label",
        regParam=float(settings.reg_param),
        elasticNetParam=float(settings.elastic_net),
        maxIter=int(settings.max_iter),
        standardization=True,
        fitIntercept=True,
        aggregationDepth=int(settings.aggregation_depth),
        family="binomial",
    )
    if settings.weighted:
        params["weightCol"] = WEIGHT_COL
    return LogisticRegression(**params)


def feature_stages(settings: ModelSettings) -> PipelineModel:
    """Preparation, hasher, assembler and width-only metadata: impression rows to model input."""
    return PipelineModel(stages=[
        PrepareImpressions(weekStart=settings.week_start),
        hasher(settings.hash_bins),
        assembler(),
        compact_features(settings.hash_bins),
    ])


def click_pipeline(settings: ModelSettings) -> Pipeline:
    """Feature stages followed by the regression, as one estimator."""
    return Pipeline(stages=[*feature_stages(settings).stages, logistic_regression(settings)])


def labelled_rows(log: DataFrame, sample_fraction: float | None, seed: int, week_start: str = "sunday") -> DataFrame:
    """Sampled, deduplicated, prepared and labelled rows with complete features, plus ``side``.

    Rows are prepared before the dedupe, which does not read what that changes. The filters
    after it then find finished columns and do not parse the hour stamp again.
    """
    prepared = prepare_impressions(sample_rows(log, sample_fraction, seed), week_start)
    latest = latest_per_key(prepared, "id", "ingest_ts") if "ingest_ts" in log.columns else prepared
    return filter_label(latest).where(complete_features()).withColumn("side", side_column(seed))


def stage_labelled_rows(
    log: DataFrame, sample_fraction: float | None, seed: int, week_start: str = "sunday"
) -> DataFrame:
    """``labelled_rows`` written once to the shared workspace and read back."""
    return stage_table(labelled_rows(log, sample_fraction, seed, week_start), "labelled-rows")


def class_counts(rows: DataFrame) -> tuple[int, int]:
    """(positives, negatives) of the training side, in one aggregate."""
    r = rows.where(F.col("side") == "train").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")
    ).first()
    return int(r["pos"]), int(r["neg"])


def positive_weight(pos: int, neg: int) -> float:
    """The weight of a positive: neg / max(pos, 1)."""
    return float(neg) / float(max(pos, 1))


def with_weights(rows: DataFrame, ratio: float) -> DataFrame:
    return rows.withColumn(
        WEIGHT_COL, F.when(F.col("label") == 1.0, F.lit(float(ratio))).otherwise(F.lit(1.0))
    )


@dataclass
class FittedClickModel:
    model: PipelineModel
    settings: ModelSettings
    train_pos: int
    train_neg: int
    ratio: float


def with_vectors(prepared: DataFrame, settings: ModelSettings) -> DataFrame:
    """Prepared rows with their feature vectors."""
    return PipelineModel(stages=feature_stages(settings).stages[1:]).transform(prepared)  # the first stage prepares rows


def stage_vectors(prepared: DataFrame, settings: ModelSettings) -> DataFrame:
    """Feature vectors of prepared rows and what evaluation reads, written once for all models of this width."""
    keep = ["id", "label", "side", "banner_pos", "device_type", *NUMERIC_COLS, *TIME_FEATURE_COLS, FEATURES_COL]
    return stage_table(with_vectors(prepared, settings).select(*(c for c in keep if c in (*prepared.columns, FEATURES_COL))), "vectors")


def model_input(rows: DataFrame, settings: ModelSettings, *keep: str) -> DataFrame:
    """``keep``, the label and the feature vector of prepared rows, which may have their vectors already."""
    vectors = rows if FEATURES_COL in rows.columns else with_vectors(rows, settings)
    return vectors.select(*keep, "label", FEATURES_COL)


def in_parts(instances: DataFrame, rows: int, settings: ModelSettings) -> tuple[DataFrame, ModelSettings]:
    """Deal many instances out to parts of bounded size, and settings that add up their gradients.

    In each pass a part gives one gradient as wide as the model. A tree adds them up, and
    what is left at its top goes to the driver: a deeper tree leaves fewer of many parts.
    """
    if rows <= ROWS_PER_PART // 5:  # few files, read by few tasks
        return instances, settings
    parts = -(-rows // ROWS_PER_PART)
    depth = max(settings.aggregation_depth, 3 if parts > 25 else 2)
    return instances.repartition(parts, FEATURES_COL), settings.with_values(aggregation_depth=depth)


def fit_regression(
    instances: DataFrame, settings: ModelSettings, pos: int, neg: int, staged: bool = False
) -> tuple[LogisticRegressionModel, float]:
    """Fit on all ``instances`` (see :func:`model_input`) of the two classes; also the weight of a positive.

    Unless they are ``staged``, the instances are kept in memory and on local disk, so
    that no pass computes vectors again. Lost blocks are recomputed from lineage, and the
    cache is dropped after the fit.
    """
    if pos == 0 or neg == 0:
        raise OneClassError(f"training side holds {pos} positive and {neg} negative rows")
    ratio = positive_weight(pos, neg)
    instances, settings = in_parts(instances, pos + neg, settings)
    weighted = with_weights(instances, ratio) if settings.weighted else instances
    if staged:
        return logistic_regression(settings).fit(weighted), ratio
    cached = weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return logistic_regression(settings).fit(cached), ratio
    finally:
        cached.unpersist()


def fit_click_model(rows: DataFrame, settings: ModelSettings) -> FittedClickModel:
    """Fit on the training side of staged labelled rows; one-class input is rejected."""
    pos, neg = class_counts(rows)
    train = model_input(rows.where(F.col("side") == "train"), settings)
    regression, ratio = fit_regression(train, settings, pos, neg, staged=FEATURES_COL in rows.columns)
    model = PipelineModel(stages=[*feature_stages(settings).stages, regression])
    return FittedClickModel(model, settings, pos, neg, ratio)


def click_probability() -> Column:
    """Probability of the positive class from the model's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def click_margin() -> Column:
    """Margin (log-odds) of the positive class."""
    return vector_to_array(F.col("rawPrediction"))[1]


def apply_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model output columns for impression rows (raw or prepared); null features give null scores.

    The model's first stage prepares the rows, so its output holds the
    prepared columns that the completeness check reads. Rows from
    :func:`stage_vectors` only pass the regression.
    """
    scored = (model.stages[-1] if FEATURES_COL in rows.columns else model).transform(rows)
    ok = complete_features()
    return scored.withColumns({
        "probability_1": F.when(ok, click_probability()),
        "margin": F.when(ok, click_margin()),
    })


def score_impressions(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """id and click, the probability of a click, for every input row (null when features are null)."""
    return apply_model(model, impressions).select(
        F.col("id").cast("string").alias("id"), F.col("probability_1").alias("click")
    )


SCORED_VALIDATION_COLS = ["id", "label", "banner_pos", "device_type", "probability_1", "margin"]


def stage_scored_validation(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Validation rows with their scores, computed once and written to the workspace."""
    val = apply_model(model, rows.where(F.col("side") == "validation")).select(*SCORED_VALIDATION_COLS)
    return stage_table(val, "scored-validation")


def validation_auc(scored_validation: DataFrame) -> float | None:
    """Exact ROC AUC of the validation margins, None when a class is absent."""
    r = roc_auc(scored_validation, "margin", "label").first()
    return None if r is None or r["auc"] is None else float(r["auc"])


def nonzero_coefficients(model: PipelineModel) -> int:
    """Coefficients of the fitted regression that are not exactly zero."""
    return int(model.stages[-1].coefficients.numNonzeros())




DEFAULT_SETTINGS = ModelSettings(
    hash_bins=DEFAULT_HASH_BINS,
    reg_param=DEFAULT_REG_PARAM,
    max_iter=DEFAULT_MAX_ITER,
    sample_fraction=DEFAULT_SAMPLE_FRACTION,
    seed=DEFAULT_SEED,
)
