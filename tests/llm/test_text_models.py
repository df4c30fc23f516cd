"""Quality rules, language identification and likelihood against plain versions and held-out rows."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from clickwise.llm import language, likelihood, quality
from clickwise.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up documents: nulls, empty and very long texts, repeats, other scripts and white space.
TEXTS = [
    None, "", " \n\t ", "one", "Ééé ñ 漢字 x\u0085y", "a b c d e f g h " * 5, "line one\nline one\n\n\nline two\nline one ",
    "#a $b <c> " * 30, "Plain words that follow one another without any repeat at all so that nothing here looks odd to rules "
    "counting words lines marks", "long word " * 20000, "x" * 100000, "one", "\r\nA\vB\fC  d",
]


def frame(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(covered)


def test_rule_statistics_equal_a_plain_count(spark, sf0001):
    documents = frame(spark, TEXTS)
    found = {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in quality.rule_statistics(documents).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(TEXTS)}
    real = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in quality.rule_statistics(real).collect()}
    assert found == {r.doc_id: plain_counts(r.text) for r in real.collect()}


def test_quality_verdicts_follow_the_labels(spark, sf001):
    found = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = found.join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert not any(r.kept for r in rows if r.base_failed)
    assert sum(r.kept or r.base_failed for r in good) / len(good) > 0.97
    assert sum(r.kept for r in bad) / len(bad) < 0.1


@pytest.mark.parametrize("texts", [[], [None], TEXTS])
def test_quality_without_labels_keeps_what_passes_the_rules(spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.judge_quality(frame(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(r.kept != r.base_failed for r in rows)


def test_forest_isolates_an_outlier():
    sample = np.random.default_rng(1).normal(size=(2000, 3))
    scores = quality.IsolationForest.grow(sample).score(np.array([[0.0, 0, 0], [9.0, 9, 9]]))
    assert scores[0] < 0.5 < scores[1]


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_language(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(documents, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    from pyspark.sql import functions as F

    texts = ["the cat and the dog"] * 3 + ["der hund und die katze"] * 3 + [None, "", "123 !!", "THE dog AND the CAT"]
    langs = dict.fromkeys(range(3), "en") | dict.fromkeys(range(3, 6), "de") | {9: None}
    rows = sorted(language.identify_language(frame(spark, texts, langs), F.lit(True)).collect())
    assert [r.lang_pred for r in rows] == ["en"] * 3 + ["de"] * 3 + ["und"] * 3 + ["en"]
    assert all(r.lang_pred == "und" for r in language.identify_language(frame(spark, texts), F.lit(True)).collect())


@pytest.mark.parametrize("n", [2, 3, 4, 7, 30])
def test_code_words_lie_far_apart(n):
    codes = language.code_words(n)
    differ = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(differ) >= (codes.shape[1] + 1) // 2 if n <= 7 else min(differ) > codes.shape[1] / 4


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.05, "ab": 0.1, "▁a": 0.15, "ba": 0.03, "▁ab": 0.01}

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(k) :]) for k, p in pieces.items() if text.startswith(k))

    lattice = likelihood.SubwordLattice({k: math.log(p) for k, p in pieces.items()}, 0.0)
    for word in ("a", "ab", "abab", "bababa", "abaabbab"):
        assert math.isclose(math.exp(lattice.log_probability(word)), total("▁" + word))


def test_scores_equal_a_plain_count(spark):
    from pyspark.sql import functions as F

    texts = TEXTS + ["a a b", "A c unseen", "b c d", "Ünseen É é"]
    trained = [t or "" for i, t in enumerate(texts) if i % 3]
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
    counts = Counter(w for t in trained for w in split(t))
    total = sum(counts.values())
    for common in (1, 20, 10**6):
        rows = likelihood.score_documents(
            frame(spark, texts), F.col("doc_id") % 3 != 0, tokenizer_file("piece_bpe_32k.model"), common
        ).collect()
        assert len(rows) == len(texts)
        for r in rows:
            words = split(texts[r.doc_id])
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_likelihood_of_an_empty_table(spark):
    from pyspark.sql import functions as F

    assert likelihood.score_documents(frame(spark, []), F.lit(True), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_likelihood_holds_documents_out_by_checksum(spark, sf0001):
    rows = {r.doc_id: r for r in likelihood.document_likelihood(spark, sf0001).collect()}
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(rows) == len(documents)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 7 == 2) for i, r in rows.items())


def test_the_forest_sample_does_not_grow_with_the_partitions(spark):
    rows = spark.range(400_000, numPartitions=64).withColumnRenamed("id", "doc_id")
    lowest = rows.orderBy(F.xxhash64("doc_id")).limit(2000)
    sample = quality.forest_sample(rows, 2000)
    assert sample.count() == 2000 and sample.exceptAll(lowest).isEmpty()
    assert quality.forest_sample(rows.limit(30), 2000).count() == 30
