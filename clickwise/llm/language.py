"""Identify the language of documents with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrays import LOWER, slices, text_bytes
from clickwise.llm.staging import staged
from clickwise.session import table_path

GRAM = 3  # bytes of lower-cased text
BUCKETS = 1 << 15
EXHAUSTIVE = 7  # up to so many languages every split into two sides gets a bit
AMBIGUOUS = 0.2  # lead in probability under which a verdict counts as ambiguous
UNKNOWN = "und"

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122))


def code_words(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each language; the rows differ in many places.

    Few languages get every way to part them into two sides. More get random
    bits, about 15 for each doubling, of the draw whose closest rows differ most.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= EXHAUSTIVE:
        rest = range(1, languages)
        sides = [set(s) for size in range(languages - 1) for s in combinations(rest, size)]
        return np.array([[1.0 if i == 0 or i in side else -1.0 for side in sides] for i in range(languages)])
    rng = np.random.default_rng(seed)
    draws = [rng.choice([-1.0, 1.0], (languages, int(15 * np.log2(languages)))) for _ in range(50)]
    return max(draws, key=lambda c: -(c @ c.T - 1e9 * np.eye(languages)).max())


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of all texts and the bounds of each text's.

    Only n-grams with a letter count; runs of other characters read as a space.
    """
    data, at = text_bytes(texts)
    data = LOWER[data]
    letter = _LETTER[data]
    data = np.where(letter, data, 32).astype(np.uint32)
    count = max(0, len(data) - GRAM + 1)
    total = np.zeros(count, np.uint32)
    for i in range(GRAM):
        total = total * np.uint32(0x01000193) + data[i : i + count]
    total = (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
    keep = letter[1 : count + 1]
    for cut in at[1:-1]:  # n-grams across two texts
        keep[max(0, cut - GRAM + 1) : cut] = False
    before = np.concatenate([[0], np.cumsum(keep)])
    return total[keep], before[np.minimum(at, count)]


def gram_counts(labelled: DataFrame) -> DataFrame:
    """Number of times that each hashed n-gram stands in all texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            found, bounds = grams(batch.column("text"))
            languages = batch.column("lang").dictionary_encode()
            names = languages.dictionary.to_pylist()
            codes = np.repeat(languages.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
            own = np.bincount(codes * BUCKETS + found, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names, own):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            bucket = np.flatnonzero(row)
            columns = [pa.array([name] * len(bucket), pa.string()), pa.array(bucket), pa.array(row[bucket])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    partial = labelled.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    return partial.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


@dataclass
class OutputCodes:
    """One linear classifier per bit of the languages' code words."""

    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # bucket x bit
    trust: np.ndarray  # how well each bit's two sides can be told apart

    @classmethod
    def fit(cls, counts: dict[str, np.ndarray]) -> "OutputCodes":
        """Fit each bit as the log-odds of an n-gram on its two sides, every language weighing the same."""
        languages = sorted(counts)
        shares = np.array([(counts[x] + 0.5) / (counts[x].sum() + 0.5 * BUCKETS) for x in languages]).reshape(-1, BUCKETS)
        codes = code_words(len(languages))
        sides = [np.maximum(codes * s, 0).T @ shares / np.maximum((codes * s > 0).sum(0), 1)[:, None] for s in (1, -1)]
        plus, minus = (np.where(x > 0, x, 1 / BUCKETS) for x in sides)
        weights = np.log(plus / minus)
        return cls(languages, codes, weights.T.astype(np.float32), ((plus - minus) * weights).sum(1))

    def probabilities(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each language for each text, by loss-weighted decoding.

        A bit costs a language ``log(1 + exp(-margin))``, weighted by the bit's
        trust; the language whose code word costs least is the nearest.
        """
        sizes = np.diff(bounds)
        margins = np.zeros((len(sizes), self.codes.shape[1]))
        for bit in range(self.codes.shape[1]):
            total = np.concatenate([[0.0], np.cumsum(self.weights[:, bit][found], dtype=np.float64)])
            margins[:, bit] = total[bounds[1:]] - total[bounds[:-1]]
        margins /= np.sqrt(np.maximum(sizes, 1))[:, None]  # neighbouring n-grams overlap, so evidence grows slower
        costs = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ (self.trust / max(self.trust.sum(), 1e-9))
        odds = np.exp(costs.min(1, keepdims=True) - costs)
        return odds / odds.sum(1, keepdims=True)


def identify_language(documents: DataFrame, training: Column, ambiguous: float = AMBIGUOUS) -> DataFrame:
    """Predict the language of every whole text, learning from rows where ``training`` holds.

    ``documents`` has doc_id, text and lang; only training rows with a text and a
    lang teach, all of them, as counts. One row per document: ``lang_pred``, a
    ``score`` between 0 and 1, and ``is_ambiguous`` if the next language comes close. A
    null text, one without a letter, and every text where nothing could be learned
    are ``und`` with score 0. Repeated texts get equal predictions.
    """
    labelled = documents.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts: dict[str, np.ndarray] = {}
    for row in staged(gram_counts(labelled), "language-grams").toLocalIterator():  # languages times buckets at most
        counts.setdefault(row["lang"], np.zeros(BUCKETS))[row["bucket"]] = row["n"]
    shared = documents.sparkSession.sparkContext.broadcast(OutputCodes.fit(counts))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches):
            text = batch.column("text")
            spoken = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            spoken &= bool(model.languages)
            best, score, lead = np.full(len(text), -1), np.zeros(len(text)), np.zeros(len(text))
            if model.languages:
                chance = model.probabilities(*grams(text))
                ranked = np.sort(np.pad(chance, ((0, 0), (1, 0))), axis=1)
                best, score, lead = chance.argmax(1), ranked[:, -1], ranked[:, -1] - ranked[:, -2]
            columns = [
                batch.column("doc_id"),
                pa.array(names[np.where(spoken, best, -1)], pa.string()),
                pa.array(np.where(spoken, score, 0.0)),
                pa.array(spoken & (lead < ambiguous)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "is_ambiguous"])

    schema = "doc_id long, lang_pred string, score double, is_ambiguous boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, schema)


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of the id, is never learned from."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "is_ambiguous")
