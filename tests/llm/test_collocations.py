"""Collocations against plain counts over all documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from clickwise.llm import collocations


def plain_collocations(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= 10 and " " in p}
        scored = []
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, k = min((1000000 * a * a // (f[x] * f[y]), k) for k, (x, y) in enumerate(cuts))
            inside = [b for q, b in frequent.items() if len(q.split(" ")) > len(words) and f" {phrase} " in f" {q} "]
            if not any(100 * b >= 50 * a for b in inside):
                scored.append((-score, -a, phrase.encode(), phrase, a, f[cuts[k][0]], f[cuts[k][1]], score))
        for rank, (_, _, _, phrase, a, l, r, score) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase, a, l, r, totals[lang], score))
    return sorted(found)


def made_up_rows():
    draw = random.Random(9)
    words = ["of", "The", "new", "York", "City", "état", "a", "\x00", "b-c", "x", "\U0001f600", "￮"]
    rows = []
    for i in range(300):
        own = draw.choices(words, [2**-w for w in range(len(words))], k=draw.randrange(60))
        text = "".join(w + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for w in own) + draw.choice(["New York City", "etc"])
        rows.append((text, draw.choice(["en", "fr", None, "und", ""])))
    return rows + [(None, "en"), ("", "xx"), (" ,.\n", "fr"), ("Go on " * 3000, "en"), rows[0], rows[0]]


def test_phrases_equal_plain_counts(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, n int")
    found = collocations.mine_collocations(documents.repartition(5), top=40)
    expected = plain_collocations(rows, 40)
    assert len(expected) > 60 and any(r[2].count(" ") == 2 for r in expected)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_tiles_count_dense_and_sparse_pairs():
    draw = np.random.default_rng(1)
    left, right = (np.minimum(draw.geometric(0.01, 200_000) - 1, 900) for _ in range(2))
    at, counts = collocations.tile_counts(left, right)
    assert dict(zip(zip(left[at].tolist(), right[at].tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r = 123_456_789_012, 123_456_789_013, 999_999_999_989
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(collocations._quotient("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (l * r)


def test_empty_table_has_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
