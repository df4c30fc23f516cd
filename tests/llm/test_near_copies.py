"""Near copies against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickwise.llm import near_copies


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_classes(texts):
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(texts))]


def classes(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string, class_id string"))
    found = {r.doc_id: r.class_id for r in found.collect()}
    assert len(found) == len(texts)
    return [found[i] for i in range(len(texts))]


def made_up_texts(groups=25, size=6):
    """Texts of random words; most groups hold copies of one text with a few words changed."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(draw.choice([30, 200, 600]))]
        for changes in range(size):
            own = list(base)
            for _ in range(changes * len(base) // 200):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own))
    return texts + [None, "", None, "one", "One", "two words", "x " * 4000, "x " * 3900, texts[0]]


def test_classes_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    found, plain = classes(spark, texts), plain_classes([(t or "").replace("One", "one") for t in texts])
    repeats = {len(texts) - 3, len(texts) - 2}  # labelled shingles tell 4000 repeats from one
    assert all(a == b for i, (a, b) in enumerate(zip(found, plain)) if i not in repeats)
    assert found[-3] == found[-2]


def test_one_large_group_stays_whole(spark):
    draw = random.Random(4)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    texts = []
    for i in range(400):
        own = list(base)
        own[draw.randrange(300)] = f"other{i}"
        texts.append(" ".join(own))
    assert set(classes(spark, texts)) == {0}


def test_copies_close_to_their_original_only(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    texts = []
    for i in range(150):
        own = list(base)
        for place in draw.sample(range(5, 290, 6), 6):
            own[place] = f"other{i}-{place}"
        texts.append(" ".join(own))
    texts[90] = " ".join(base)
    assert len(set(plain_classes(texts[:90]))) > 45
    assert set(classes(spark, texts)) == {0}


def test_close_pairs_among_many_texts_of_one_template(spark):
    """All texts share a template and are too far apart; some have one close partner."""
    draw = random.Random(6)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]

    def changed(text, places, name):
        return [f"{name}-{i}" if i in places else w for i, w in enumerate(text)]

    texts, slots = [], range(5, 295, 6)
    for i in range(1200):
        texts.append(changed(base, draw.sample(slots, 8), f"own{i}"))
    for i in range(200):
        texts.append(changed(texts[i], draw.sample(slots, 5), f"pair{i}"))
    texts = [" ".join(t) for t in texts]
    sets = [shingles(t) for t in texts]
    near = lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    close = [i for i in range(200) if near(i, 1200 + i)]
    assert len(close) > 150
    found = classes(spark, texts)
    assert all(found[i] == found[1200 + i] for i in close)
    assert len(set(found)) > 1000


@pytest.mark.parametrize("texts", [[], [None], ["a b c"]])
def test_small_tables(spark, texts):
    assert classes(spark, texts) == list(range(len(texts)))


def test_chain_of_links_is_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "doc_id long, leader long")
    assert {(r.doc_id, r.class_id) for r in near_copies.connected(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def test_alignment_minds_order():
    a, _ = near_copies.labelled_shingles(pa.array([" ".join(f"w{i}" for i in range(104))]))
    assert near_copies.aligned_share(a, a) == 1
    assert near_copies.aligned_share(a, np.roll(a, 5)) == 95 / 105
    assert near_copies.aligned_share(a, a[::-1]) == 0
