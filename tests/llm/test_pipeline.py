"""Each stage of the corpus pipeline on hard texts and on no texts at all."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    """Made-up prose of common and rare words."""
    draw = random.Random(seed)
    common = "the of and to in is that it was for on are with as they be at this have from".split()
    return " ".join(draw.choice(common) if draw.random() < 0.4 else f"{draw.choice('bcdfglmnprst')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.choice(['a', 'en', 'ing', 'ed', 'er'])}" for _ in range(words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    # Made-up texts: null, empty, white space, repeated, and one of 60,000 words.
    texts = [None, "", " \n\t\n ", prose(1), prose(1), prose(2), "\n".join(prose(s, 60) for s in range(10, 1010)), None, "short"]
    rows = [(i, t, None if i % 4 == 3 else "en", None if i % 3 == 2 else f"site{i}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def kept_by(spark, name, docs, data_dir):
    stage = dict(STAGES)[name](spark, docs, data_dir)
    if name != "packing":
        assert tuple(stage.columns) == COLUMNS
    return {r["doc_id"]: r for r in stage.collect()}


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_stage_on_no_documents(spark, sf0001, name):
    assert kept_by(spark, name, spark.createDataFrame([], SCHEMA), sf0001) == {}


def test_quality_rules_drop_texts_without_words(spark, sf0001, odd_documents):
    kept = kept_by(spark, "quality rules", odd_documents, sf0001)
    assert not {0, 1, 2, 7, 8} & kept.keys()


def test_line_dedup_empties_later_copies(spark, sf0001, odd_documents):
    kept = kept_by(spark, "line dedup", odd_documents, sf0001)
    assert kept.keys() == {0, 1, 2, 3, 5, 6, 7, 8}  # only the second copy held nothing else
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    assert all(r["text"] == texts[i] for i, r in kept.items())


def test_near_dedup_keeps_one_of_each_group(spark, sf0001, odd_documents):
    kept = kept_by(spark, "near dedup", odd_documents, sf0001)
    assert {3, 5, 6, 8} <= kept.keys() and 4 not in kept


def test_decontamination_drops_benchmark_texts_only(spark, sf0001, odd_documents):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 100").first()["text"]
    docs = odd_documents.union(spark.createDataFrame([(50, f"read this: {item}", "en", "s", 9)], SCHEMA))
    kept = kept_by(spark, "decontamination", docs, sf0001)
    assert kept.keys() == set(range(9))


def test_packing_holds_every_document(spark, sf0001, odd_documents):
    pieces = corpus_pipeline.pack(spark, odd_documents, sf0001)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == set(range(9))
