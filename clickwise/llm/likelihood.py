"""Score documents with language models learned from the corpus.

The main model sums over all ways to split a word into pieces of an existing
subword vocabulary. The base model counts whole words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickwise.llm.arrays import LOWER, SPACE, runs, slices, span_hashes, text_bytes
from clickwise.llm.staging import staged
from clickwise.session import table_path

COMMON_WORDS = 200_000  # words with at least this fraction of all tokens are sent to every executor
WORD_MARK = "▁"
END_KEY = 0  # stands for the end of a text among word hashes


class SubwordLattice:
    """Probability of a word under a unigram model, over all its segmentations."""

    def __init__(self, pieces: dict[str, float], end: float) -> None:
        """``pieces`` maps each piece to its log-probability; single bytes are written ``<0x41>``."""
        self.end = end
        self.bytes = [pieces.get(f"<0x{b:02X}>", -30.0) for b in range(256)]
        self.scores: dict[str, float | None] = {p[:n]: None for p in pieces for n in range(1, len(p))} | pieces

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of every segmentation, by forward recursion."""
        text, scores, exp, log1p = WORD_MARK + word, self.scores, math.exp, math.log1p
        size = len(text)
        forward: list[float | None] = [0.0] + [None] * size
        for start in range(size):
            here = forward[start]
            if scores.get(text[start]) is None:  # spell the character in bytes
                forward[start + 1] = _either(forward[start + 1], here + sum(self.bytes[b] for b in text[start].encode()))
            for end in range(start + 1, size + 1):
                score = scores.get(text[start:end], 1.0)
                if score is None:  # only longer pieces begin like this
                    continue
                if score > 0:  # none does
                    break
                new, old = here + score, forward[end]
                if old is None:
                    forward[end] = new
                elif new > old:
                    forward[end] = new + log1p(exp(old - new))
                else:
                    forward[end] = old + log1p(exp(new - old))
        return forward[-1]


def _either(old: float | None, new: float) -> float:
    return new if old is None else float(np.logaddexp(old, new))


def vocabulary(model: bytes) -> tuple[SentencePieceProcessor, list[str]]:
    """A subword vocabulary and its pieces; its own ranks are no probabilities, so they aren't used."""
    processor = SentencePieceProcessor(model_proto=model)
    return processor, [processor.id_to_piece(i) for i in range(processor.get_piece_size())]


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, word starts and ends, word hashes and each text's bounds among words."""
    data, at = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends = runs(~SPACE[data], at)
    return data, starts, ends, np.maximum(span_hashes(data, starts, ends), 1), np.searchsorted(starts, at)


def word_table(documents: DataFrame, training: Column) -> DataFrame:
    """Each distinct word by its hash: ``spelled``, ``total`` tokens in all texts and ``n`` in training texts.

    Each text also counts one end, under END_KEY.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts, ends, keys, bounds = _words(batch)
            learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(np.int64)
            keys, first, code, total = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            n = np.bincount(code, np.repeat(learned, np.diff(bounds)), len(keys)).astype(np.int64)
            run = data.tobytes()
            spelled = [run[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            columns = [
                pa.array(np.append(keys, np.uint64(END_KEY)).view(np.int64)),
                pa.array([*spelled, b""], pa.binary()).cast(pa.string()),
                pa.array(np.append(total, batch.num_rows)),
                pa.array(np.append(n, learned.sum())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["word", "spelled", "total", "n"])

    texts = documents.select("text", F.coalesce(training, F.lit(False)).alias("learned"))
    found = texts.mapInArrow(count, "word long, spelled string, total long, n long")
    return found.groupBy("word").agg(F.min("spelled").alias("spelled"), *(F.sum(c).alias(c) for c in ("total", "n")))


def piece_counts(words: DataFrame, model: bytes) -> DataFrame:
    """How often each piece of the vocabulary stands in the training texts, in its usual segmentation."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, pieces = vocabulary(shared.value)
        total = np.zeros(len(pieces), np.int64)
        for batch in batches:
            split = processor.encode(batch.column("spelled").to_pylist(), num_threads=1)
            flat = np.array([i for ids in split for i in ids], np.int64)
            n = np.repeat(batch.column("n").to_numpy(), [len(ids) for ids in split])
            total += np.bincount(flat, n, len(total)).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    learned = words.where((F.col("n") > 0) & (F.col("word") != END_KEY)).select("spelled", "n")
    return learned.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def fit_lattice(counts: dict[int, int], pieces: list[str], texts: int) -> SubwordLattice:
    """Turn piece counts into log-probabilities; every piece and the end of a text get one count more."""
    total = sum(counts.values()) + texts + len(pieces) + 1
    scores = {piece: math.log((counts.get(i, 0) + 1) / total) for i, piece in enumerate(pieces)}
    return SubwordLattice(scores, math.log((texts + 1) / total))


def score_documents(
    documents: DataFrame, training: Column, vocabulary_file: str, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Score every whole text under both models, learned from all rows where ``training`` holds.

    Words are runs of characters other than ASCII white space, A-Z in lower case;
    each text ends with one more token. One row per row of ``documents``:

    - ``n_tokens`` and ``n_known``, those of them that training texts hold;
    - ``train_tokens``, the number of tokens learned from;
    - ``base_score``, the sum of log10((c + 1) / (N + V + 1)) over tokens, with c
      the token's count and V the number of distinct tokens;
    - ``score``, the log10 probability of the text, every segmentation counted.

    Each distinct word is scored once, in a table of all words. Entries of words
    that make up at least one in ``common_words`` of all tokens, so at most
    ``common_words`` entries, go to every executor; texts meet those of rarer words
    in a join. Words are told apart by a 64-bit hash. A null or empty text is its
    end alone; repeated texts get equal scores; ``doc_id`` must be unique.
    """
    spark = documents.sparkSession
    with open(vocabulary_file, "rb") as f:
        model = f.read()
    words = staged(word_table(documents, training), "words")
    sums = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "n")), F.count_if(F.col("n") > 0))
    all_tokens, tokens, distinct = sums.first()
    texts = sum(r["n"] for r in words.where(F.col("word") == END_KEY).collect())
    pieces = {r["piece"]: r["n"] for r in piece_counts(words, model).collect()}  # as many as the vocabulary has
    lattice = spark.sparkContext.broadcast(fit_lattice(pieces, vocabulary(model)[1], texts))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice.value
        for batch in batches:
            keys, spelled = (batch.column(c).to_pylist() for c in ("word", "spelled"))
            logs = [model.end if k == END_KEY else model.log_probability(w) for k, w in zip(keys, spelled)]
            gain = np.log10(batch.column("n").to_numpy() + 1)
            known = batch.column("n").to_numpy() > 0
            columns = [batch.column("word"), batch.column("total"), *map(pa.array, (known, gain, np.array(logs) / math.log(10)))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "total", "known", "gain", "score"])

    entries = staged(words.mapInArrow(weigh, "word long, total long, known boolean, gain double, score double"), "word-scores")
    frequent = F.col("total") * common_words >= all_tokens
    common = entries.where(frequent).orderBy("word").toPandas()
    shared = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("word", "known", "gain", "score")])
    names = ["doc_id", "word", "n_tokens", "n_known", "gain", "score"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, *values = shared.value
        for batch in slices(batches):
            keys, bounds = _words(batch)[3:]
            rows = np.arange(batch.num_rows)
            owner = np.append(np.repeat(rows, np.diff(bounds)), rows)
            token = np.append(keys.view(np.int64), np.full(len(rows), END_KEY))
            at = np.minimum(np.searchsorted(listed, token), max(len(listed) - 1, 0))
            found = listed[at] == token if len(listed) else np.zeros(len(token), bool)
            known, gain, score = (np.bincount(owner[found], v[at[found]], len(rows)).astype(float) for v in values)
            totals = [np.diff(bounds) + 1, known.astype(np.int64), gain, score]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.nulls(len(rows), pa.int64()), *map(pa.array, totals)], names)

            owner, token = owner[~found], token[~found]
            order = np.lexsort((token, owner))
            owner, token = owner[order], token[order]
            new = np.ones(len(token), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (token[1:] != token[:-1])
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(token)))  # how often the text has the word, which is still to be scored
            doc = batch.column("doc_id").take(pa.array(owner[first]))
            none = np.zeros(len(first))
            columns = [doc, pa.array(token[first]), pa.array(times), pa.array(none.astype(np.int64)), pa.array(none), pa.array(none)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, word long, n_tokens long, n_known long, gain double, score double"
    parts = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(add_up, schema), "text-scores")
    rare = parts.where(F.col("word").isNotNull()).select("doc_id", "word", F.col("n_tokens").alias("times"))
    rare = rare.join(entries.where(~frequent).drop("total"), "word").select(
        "doc_id",
        F.lit(0).cast("long").alias("n_tokens"),
        (F.col("times") * F.col("known").cast("long")).alias("n_known"),
        *((F.col("times") * F.col(c)).alias(c) for c in ("gain", "score")),
    )
    whole = parts.where(F.col("word").isNull()).select(*rare.columns).unionByName(rare)
    sums = whole.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in rare.columns[1:]))
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        "score",
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document; a seventh of them, by a checksum of the id, is never learned from."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(documents, ~held_out, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
