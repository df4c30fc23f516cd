"""Fingerprints and their components against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickwise.llm import fingerprints


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            near = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            if near < least[i]:
                least[i], changed = near, True
    return least


def made_up_texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdé", k=4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(900)]
        for changes in range(8):
            own = list(base)
            for _ in range(changes):
                own[draw.randrange(len(own))] = word()
            texts.append(draw.choice([" ", "  ", "\n", "\x0b"]).join(own))
    return texts + [None, "", " \t\n", "One", "one", "two Words", "x " * 5000, "\x00   \x1f x", texts[0]]


@pytest.mark.parametrize("bucket", [2, fingerprints.BUCKET])  # with 2, nearly all go through shared neighbours
def test_components_equal_those_of_all_pairs(spark, bucket):
    texts = made_up_texts()
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, key int")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.group_by_fingerprint(documents, bucket).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    least = plain_components(prints)
    assert len(set(least)) < len(set(prints))  # some fingerprints are linked, not equal
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, least))}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_planes_find_every_pair_within_the_radius(radius):
    draw = np.random.default_rng(radius)
    values = draw.integers(0, 2**63, 40).astype(np.uint64).repeat(5)
    for _ in range(3):
        values ^= np.uint64(1) << draw.integers(0, 64, len(values)).astype(np.uint64) * draw.integers(0, 2, len(values)).astype(np.uint64)
    found = set(zip(*(a.tolist() for a in fingerprints.near_matches(values, radius))))
    every = values.tolist()
    assert found == {(i, j) for j in range(len(every)) for i in range(j) if (every[i] ^ every[j]).bit_count() <= radius}


def test_empty_table_has_no_components(spark):
    assert fingerprints.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
