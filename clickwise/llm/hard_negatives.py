"""Mine hard negatives: vectors of another label that score well, but clearly below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.staging import staged
from clickwise.session import table_path

SCALE = 256  # steps per unit of a component
POSITIVES = 5
NEGATIVES = 10
LOWEST, HIGHEST = 30, 90  # a negative's score in percent of the positive's
SEGMENTS = (16, 4)  # components in a segment, from coarse to fine
BLOCK_VALUES = 1 << 23  # components of the rows, and of the anchors, in one task
CELLS = 1 << 21  # scores held at a time
SEED_SHARE = 16  # one row in so many sets the first floors

_MATCH = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def whole_components(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Components in whole steps, a row per vector, shorter vectors filled with zeros."""
    lists = vectors.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    values[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return np.floor(SCALE * values)


def segment_summary(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, scaled so that their products add up to scores."""
    segments = values.reshape(len(values), values.shape[1] // size, size)
    mean = segments.mean(2)
    return mean * np.sqrt(size), np.sqrt(((segments - mean[:, :, None]) ** 2).sum(2))


def bounded_scores(
    anchors: np.ndarray, rows: np.ndarray, least: np.ndarray, most: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Exact scores of runs of anchors with the rows that may reach from ``least`` to ``most``.

    A score is the sum of the products of the segments' means, give or take at most
    the products of their deviations. Rows whose range lies outside for all
    anchors of a run are left out; the others go on to shorter segments, and what
    is left is scored in full.
    """
    levels = [(segment_summary(anchors, size), segment_summary(rows, size)) for size in SEGMENTS]
    exact = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1]) < 2**53
    step = max(1, CELLS // max(1, len(rows)))
    for start in range(0, len(anchors), step):
        run = slice(start, start + step)
        left = np.arange(len(rows))
        for (anchor_mean, anchor_spread), (mean, spread) in levels:
            middle = anchor_mean[run] @ mean[left].T
            width = anchor_spread[run] @ spread[left].T * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1  # rounding included
            possible = (middle + width >= least[run, None]) & (middle - width <= most[run, None])
            left = left[possible.any(0)]
        if exact:
            scores = anchors[run] @ rows[left].T
        else:
            scores = anchors[run].astype(np.int64) @ rows[left].astype(np.int64).T
        yield run, left, scores


def best_in_row(scores: np.ndarray, usable: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``count`` highest usable scores, ties by column."""
    if scores.shape[1] > count:
        ranked = np.where(usable, scores, -np.inf)
        usable = usable & (ranked >= np.partition(ranked, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(usable)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _search(same_label: bool, count: int):
    """A function for the anchors and rows of one block: each target's best rows of the same or of other labels."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        longest = max(pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in (anchors, rows))
        width = -(-max(longest, 1) // SEGMENTS[0]) * SEGMENTS[0]
        values, row_values = (whole_components(t["embedding"], width) for t in (anchors, rows))
        ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        labels, row_labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        targets = anchors["targets"].combine_chunks()
        owner = np.repeat(np.arange(len(anchors)), pc.list_value_length(targets).to_numpy(zero_copy_only=False))
        target = {f: pc.struct_field(pc.list_flatten(targets), f).to_numpy(zero_copy_only=False) for f in ("id", "score", "least", "most")}
        least, most = np.full(len(anchors), np.inf), np.full(len(anchors), -np.inf)
        np.minimum.at(least, owner, target["least"])
        np.maximum.at(most, owner, target["most"])

        found = [np.zeros((5, 0), np.int64)]
        # With equal labels asked for, each label's anchors meet only its rows.
        for label in np.unique(labels) if same_label else [None]:
            own = np.flatnonzero(labels == label) if same_label else np.arange(len(anchors))
            met = np.flatnonzero(row_labels == label) if same_label else np.arange(len(rows))
            for run, left, scores in bounded_scores(values[own], row_values[met], least[own], most[own]):
                chosen, left = own[run], met[left]
                use = np.flatnonzero(np.isin(owner, chosen))
                at = np.searchsorted(chosen, owner[use])
                fits = (row_labels[left] == labels[chosen][:, None]) == same_label
                fits &= row_ids[left] != ids[chosen][:, None]
                scores, usable = scores[at], fits[at]
                usable &= (scores >= target["least"][use, None]) & (scores <= target["most"][use, None])
                t, column = best_in_row(scores, usable, count)
                own_target = use[t]
                found.append(np.stack([
                    ids[owner[own_target]], target["id"][own_target], target["score"][own_target],
                    row_ids[left[column]], scores[t, column].astype(np.int64),
                ]))
        columns = np.concatenate(found, axis=1)
        return pa.table([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return search


def _best(anchors: DataFrame, rows: DataFrame, groups: int, blocks: int, same_label: bool, count: int) -> DataFrame:
    """The best ``count`` rows for every target of every anchor, with their ``rank``.

    Rows are dealt into blocks by a hash, anchors into groups, and each pair of block
    and group is one task of bounded size, so no vector is too common. Both numbers are
    integers on both sides: equal numbers of other types would go to other partitions.
    """
    dealt = lambda df, own, n, other, m: df.withColumns({
        own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    }).groupBy("block", "group")
    left, right = dealt(anchors, "group", groups, "block", blocks), dealt(rows, "block", blocks, "group", groups)
    found = left.cogroup(right).applyInArrow(_search(same_label, count), _MATCH)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _targets(targets: Column) -> Column:
    return targets.cast("array<struct<id:bigint,score:bigint,least:double,most:double>>").alias("targets")


def _finite() -> Column:
    return F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score clearly lower.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` says which of them are
    anchors. Components are rounded down to 1/256, and a score is the inner product
    of these steps. Positives are an anchor's five best rows of its own label;
    negatives score 30 to 90 percent of the positive, and the ten best are returned
    with their ``rank``. Ties go to the lower ``vec_id``, which must be unique.

    Rows with a null id, label or vector, or a component that is null or not finite,
    take no part; shorter vectors count as filled up with zeros; anchors without
    positives or negatives have no rows, and neither has an empty table; other
    columns are ignored. Scores must fit in 64 bits.

    All rows are searched. A part of them is searched first: the best scores there
    are floors that let whole segments of the other rows be passed over.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(_finite(), F.lit(False)))
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = staged(rows, "vectors")
    size = F.size("embedding").cast("long")
    total, asked = rows.agg(F.sum(size), F.sum(F.when(F.col("is_anchor"), size))).first()
    blocks = max(spark.sparkContext.defaultParallelism, -(-(total or 0) // BLOCK_VALUES))
    groups = -(-(asked or 1) // BLOCK_VALUES)
    first_blocks = -(-blocks // SEED_SHARE)
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.select(*(F.col(c).alias(c) for c in anchors.columns))  # columns apart from the anchors' own
    some = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(SEED_SHARE)) == 0)

    def search(asking: DataFrame, same_label: bool, count: int) -> DataFrame:
        """Search some rows, raise each target's floor to its last score there, and search all rows."""
        seen = _best(asking, some, groups, first_blocks, same_label, count).where(F.col("rank") == count)
        floors = seen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("positive_id", "score"))).alias("floors"))
        raised = F.transform("targets", lambda t: F.struct(
            t["id"], t["score"], F.greatest(t["least"], F.try_element_at("floors", t["id"]).cast("double")), t["most"]
        ))
        asking = asking.join(floors, "vec_id", "left").select("vec_id", "label", "embedding", _targets(raised))
        return _best(asking, rows, groups, blocks, same_label, count)

    every = F.array(F.struct(F.lit(-1), F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    positives = search(anchors.select("*", _targets(every)), True, POSITIVES)
    low, high = F.ceil(F.col("score") * LOWEST / F.lit(100)), F.floor(F.col("score") * HIGHEST / F.lit(100))
    wanted = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(_targets(F.collect_list(F.struct("found_id", "score", low, high))))
    negatives = search(anchors.join(staged(wanted, "positives"), "vec_id"), False, NEGATIVES)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives_of_every_hundredth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of all labels is moved on by one, as if mislabelled."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
