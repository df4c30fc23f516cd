"""Contamination and shared lines against plain versions."""

import re
from collections import defaultdict

import pytest

from clickwise.llm import boilerplate, contamination

NOT_WORD = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in NOT_WORD.split(folded) if w]


def plain_hits(text, items):
    own, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        words = plain_words(item)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == words[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def check_contamination(spark, texts, items):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in contamination.find_contamination(documents, benchmark).collect():
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == plain_hits(texts[r.doc_id], items), texts[r.doc_id]


def test_contamination_of_made_up_texts(spark):
    long = " ".join(f"w{i % 17} É{i % 5}" for i in range(40))
    items = [(1, long), (1, long), (2, "Short, item"), (10, "a a a a a a a a a a a a a a a"), (3, None), (4, " .. "), (5, "one " * 13)]
    texts = [None, "", "...", long, "x " + long[10:90] + " y", "the SHORT-item, short item", "a " * 14, "a " * 12, "a " * 200,
             "one " * 14, long + " " + long, "é" + long, "word " * 3000 + "short item"]
    check_contamination(spark, texts, items)
    check_contamination(spark, texts, [(3, None)])
    check_contamination(spark, [], items)


def test_contamination_of_documents(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    texts += [f"lead in words {t} and on" for _, t in items[:5]]
    check_contamination(spark, texts, items)


def plain_removal(rows, min_sites, min_words, passage_words=50):
    sites, documents, first = defaultdict(set), defaultdict(set), {}
    for doc, text, site in rows:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\r")
            if len(key.split()) >= min_words:
                sites[key].add(site)
                documents[key].add(doc)
                first[key] = min(first.get(key, doc), doc)
    gone = {k for k, s in sites.items() if len(s) >= min_sites or len(k.split()) >= passage_words and len(documents[k]) > 1}
    keep = lambda doc, line: line.strip(" \t\r") not in gone or first[line.strip(" \t\r")] == doc
    return {doc: text if text is None else "\n".join(x for x in text.split("\n") if keep(doc, x)) for doc, text, _ in rows}


@pytest.mark.parametrize("min_sites", [2, 3, 12])
def test_shared_lines_go_but_once(spark, min_sites):
    # Made-up pages: a footer on every site, a line on three sites, blank and short lines, nulls.
    footer, some = "all rights reserved by this site", "a line of five words  "
    rows = [(i, f"own text number {i} stands here\n{footer}\n\nok" + f"\n{some}" * (i % 7 == 0), f"s{i % 20}") for i in range(60)]
    rows += [(100, None, "s1"), (101, "", None), (102, footer, None), (103, f"{some}\n{some}", "s2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as key", "2 as sites")
    found = boilerplate.remove_boilerplate(documents, min_sites).collect()
    assert {r.doc_id: r.text for r in found} == plain_removal(rows, min_sites, 5)
    assert all(r.key == 1 and r.sites == 2 for r in found)


def test_passages_of_one_site_go_but_once(spark):
    # Made-up texts: a passage of 50 words in two documents of one site, one of 49 words, and one repeated in its own document.
    passage, shorter, own = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("p", 50), ("s", 49), ("o", 60)))
    rows = [(1, f"first\n{passage}\n{shorter}", "a"), (2, f"second\n {passage}\t\n{shorter}", "a"), (3, f"{own}\n{own}", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(documents).collect()}
    assert found == {1: rows[0][1], 2: f"second\n{shorter}", 3: rows[2][1]} == plain_removal(rows, 3, 5)


def test_shared_lines_of_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    found = boilerplate.documents_without_boilerplate(spark, sf001).collect()
    assert {r.doc_id: r.text for r in found} == plain_removal(rows, 3, 5)
