"""Reject low-quality documents by simple rules and by how unusual their statistics are."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrays import SPACE, runs, slices, span_hashes, sums_by_text, text_bytes, window_hashes
from clickwise.llm.staging import staged
from clickwise.session import table_path

REPEAT_WINDOW = 8  # words
SYMBOLS = b"#*$%&|<>"
TREES = 100
TREE_ROWS = 256
GOOD_WEIGHT = 5.0  # how many times worse it is to lose a good document than to keep a bad one
SCORE_BINS = 2000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("word_length", "symbols_per_word", "marks", "capitals")
STATISTICS = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)])

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyz")) & ~_CAPITAL
_FIRST = (_BYTES & 0xC0) != 0x80  # bytes that begin a character


def _repeated(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share key and group with another, and which with an earlier one."""
    order = np.lexsort((np.arange(len(keys)), keys, groups))
    equal = (keys[order][1:] == keys[order][:-1]) & (groups[order][1:] == groups[order][:-1])
    later = np.zeros(len(keys), bool)
    later[order[1:]] = equal
    shared = later.copy()
    shared[order[:-1]] |= equal
    return shared, later


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and shares of each text, by name; see :func:`rule_statistics`."""
    data, at = text_bytes(texts)
    starts, ends = runs(~SPACE[data], at)
    bounds = np.searchsorted(starts, at)
    n_words = np.diff(bounds)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    words = span_hashes(data, starts, ends)
    first = sums_by_text(_FIRST[data] & ~SPACE[data], at)

    windows = window_hashes(words, REPEAT_WINDOW)
    whole = np.flatnonzero(text_of[: len(windows)] == text_of[len(words) - len(windows) :])
    found, _ = _repeated(windows[whole], text_of[whole])
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, whole[found], 1)
    np.add.at(steps, whole[found] + REPEAT_WINDOW, -1)
    repeated = sums_by_text(np.cumsum(steps[:-1]) > 0, bounds)

    line_starts, line_ends = runs(data != 10, at)
    line_bounds = np.searchsorted(line_starts, at)
    line_text = np.repeat(np.arange(len(n_words)), np.diff(line_bounds))
    spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    _, later = _repeated(span_hashes(data, line_starts, line_ends)[spoken], line_text[spoken])
    dup_lines = np.bincount(line_text[spoken][later], minlength=len(n_words))

    symbols = sums_by_text(_SYMBOL[data], at)
    some, chars = np.maximum(n_words, 1), np.maximum(first, 1)
    return {
        "n_words": n_words,
        "word_chars": first,
        "n_symbols": symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "word_length": first / some,
        "symbols_per_word": symbols / some,
        "marks": sums_by_text(_MARK[data], at) / chars,
        "capitals": sums_by_text(_CAPITAL[data], at) / chars,
    }


def rule_statistics(documents: DataFrame) -> DataFrame:
    """Statistics of every whole text, one row per row of ``documents``.

    Words are runs of characters other than ASCII white space. ``word_chars`` are
    characters in words, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that equal an earlier line, and ``n_repeat_words`` words in
    any run of eight that the text holds twice or more. The rest, on which the
    forest splits, are averages that do not follow a text's length. A null text
    has no words.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_statistics(batch.column("text"))
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHARES)
            columns = [pa.array(found[c], k) for c, k in zip(COUNTS + SHARES, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *COUNTS, *SHARES])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, STATISTICS)


def _path_to_leaf(rows: int) -> float:
    """Expected further splits to set one of ``rows`` apart."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows if rows > 2 else 1.0


@dataclass
class IsolationForest:
    """Random trees in arrays: node i sends values below ``cut[i]`` to ``child[i]``, others to the next node."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    rows: int

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 17) -> "IsolationForest":
        """Grow trees on random rows of ``sample``; splits are drawn evenly between a column's extremes."""
        rng = np.random.default_rng(seed)
        rows = min(rows, len(sample))
        depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        shape = (trees, 2 ** (depth + 1) - 1)
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape, np.int64), np.zeros(shape), depth, rows)
        for tree in range(trees):
            pending, used = [(0, 0, sample[rng.choice(len(sample), rows, replace=False)])], 1
            while pending:
                node, level, own = pending.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
                usable = np.flatnonzero(high > low)
                forest.child[tree, node] = node  # a leaf leads to itself
                forest.path[tree, node] = level + _path_to_leaf(len(own))
                if level < depth and len(usable):
                    column = rng.choice(usable)
                    cut = rng.uniform(low[column], high[column])
                    forest.feature[tree, node], forest.cut[tree, node], forest.child[tree, node] = column, cut, used
                    below = own[:, column] < cut
                    pending += [(used, level + 1, own[below]), (used + 1, level + 1, own[~below])]
                    used += 2
        return forest

    def score(self, values: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1: the shorter its mean path, the higher."""
        total = np.zeros(len(values))
        each = np.arange(len(values))
        for feature, cut, child, path in zip(self.feature, self.cut, self.child, self.path):
            node = np.zeros(len(values), np.int64)
            for _ in range(self.depth):
                node = child[node] + ((values[each, feature[node]] >= cut[node]) & (child[node] != node))
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(_path_to_leaf(self.rows), 1e-9))


def _scored(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    shared = statistics.sparkSession.sparkContext.broadcast(forest)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy() for c in SHARES], axis=1)
            yield batch.append_column("anomaly", pa.array(shared.value.score(values)))

    return statistics.mapInArrow(score, f"{STATISTICS}, anomaly double")


def calibrated_threshold(scores: DataFrame, labels: DataFrame, good_weight: float = GOOD_WEIGHT) -> float:
    """The anomaly from which documents are rejected, set by all labelled rows.

    It makes the share of bad documents rejected, less ``good_weight`` times the
    share of good ones, as large as it gets. Nothing is rejected if either kind
    has no labels.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    bins = scores.join(known, "doc_id").groupBy(F.floor(F.col("anomaly") * SCORE_BINS).cast("int").alias("bin"))
    counts = np.zeros((SCORE_BINS + 1, 2))
    for row in bins.agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good")).collect():
        counts[row["bin"]] = row["bad"], row["good"]
    rejected = counts[::-1].cumsum(0)[::-1]  # from each bin upwards
    if not rejected[0].all():
        return float("inf")
    gain = rejected[:, 0] / rejected[0, 0] - good_weight * rejected[:, 1] / rejected[0, 1]
    return float(np.argmax(gain)) / SCORE_BINS if gain.max() > 0 else float("inf")


def forest_sample(statistics: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` documents whose ids hash lowest.

    Only hashes below a bound that about a fifth more than ``rows`` stay under are
    sorted, so the number of rows that meet does not grow with that of the tasks.
    """
    share = min(1.0, (1.2 * rows + 1000) / max(1, statistics.count()))
    low = F.xxhash64("doc_id") <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1))
    return statistics.where(low).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def judge_quality(
    documents: DataFrame, labels: DataFrame, good_weight: float = GOOD_WEIGHT, sample_rows: int = TREES * TREE_ROWS
) -> DataFrame:
    """Judge every document: ``kept`` is false if a base rule fails or its statistics are too unusual.

    The base rules reject texts under 20 words and texts of which over 30% are
    repeated words. An isolation forest, grown on at most ``sample_rows``
    documents that pass them (those whose ids hash lowest), gives each document an
    ``anomaly``; the threshold comes from ``labels`` (doc_id, quality 0 or 1).
    Null and empty texts fail; repeated documents get equal verdicts; an empty
    table gives no rows; other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    statistics = staged(rule_statistics(documents), "rule-statistics")
    sample = forest_sample(statistics.where(~failed), sample_rows).select(*SHARES)
    rows = np.array([tuple(r) for r in sample.collect()], float).reshape(-1, len(SHARES))
    if not len(rows):
        return statistics.select("*", F.lit(None).cast("double").alias("anomaly"), failed.alias("base_failed"), (~failed).alias("kept"))
    scores = staged(_scored(statistics, IsolationForest.grow(rows)), "anomalies")
    threshold = calibrated_threshold(scores.where(~failed), labels, good_weight)
    return scores.select(
        "*", failed.alias("base_failed"), (~failed & (F.col("anomaly") < threshold)).alias("kept")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    return judge_quality(documents, labels).select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
