"""Licences by notice and by folder, on made-up files."""

import math

import pytest
from pyspark.sql import functions as F

from clickwise.llm import licenses

APACHE = "Licensed under the Apache License, Version 2.0."
MIT = "Released under the MIT License."
FILES = {
    "a/LICENSE": MIT,
    "a/b/x.py": "some words that carry no notice at all\nand more of them",
    "a/b/c/LICENSE.txt": f"header line\n{APACHE}",
    "a/b/c/d/e.py": "more words without any notice",
    "a/b/c/d/own.py": f"first line here\n{MIT}\nlast line here",
    "a/empty": None,
    "z/far.py": "",
    "top.py": "no folder and no licence in these words",
}


def test_own_notice_then_nearest_folder(spark):
    rows = [(p, t, "clash") for p, t in FILES.items()]
    files = spark.createDataFrame(rows, "path string, text string, license string")
    found = {r.path: (r.license, r.found_in) for r in licenses.detect_licenses(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/x.py": ("MIT", "a"),
        "a/b/c/LICENSE.txt": ("Apache-2.0", "a/b/c/LICENSE.txt"),
        "a/b/c/d/e.py": ("Apache-2.0", "a/b/c"),
        "a/b/c/d/own.py": ("MIT", "a/b/c/d/own.py"),
        "a/empty": ("MIT", "a"),
        "z/far.py": (None, None),
        "top.py": (None, None),
    }


GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os"""
GPL_TITLE = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc."


def test_headers_titles_and_notices_inside_sentences(spark):
    texts = {
        "gpl.py": GPL_HEADER, "COPYING": GPL_TITLE, "sub/tool.py": "This small tool was released under the MIT License and comes as it is.",
        "sub/talk.txt": "we talked about the license of this software and the public",
    }
    filler = {f"sub/{i}.txt": f"and the tool comes as it is, this was small word{i} of the version we talked about" for i in range(200)}
    files = spark.createDataFrame(list((texts | filler).items()), "path string, text string")
    found = {r.path: r.license for r in licenses.notice_similarity(files, licenses.NOTICES).groupBy("path").agg(F.max_by("license", "similarity").alias("license")).collect()}
    assert found == {"gpl.py": "GPL-3.0-or-later", "COPYING": "GPL-3.0-only", "sub/tool.py": "MIT"}


def test_similarity_is_the_cosine_of_weighted_terms(spark):
    texts = {"a": "alpha beta gamma delta", "b": "alpha beta other", "c": "gamma", "d": "alpha alpha nothing"}
    files = spark.createDataFrame(list(texts.items()), "path string, text string")
    found = {r.path: r.similarity for r in licenses.notice_similarity(files, [("X", "alpha beta gamma")], 0.3).collect()}
    split = {p: t.split() for p, t in texts.items()}
    idf = lambda t: math.log((len(texts) + 2) / (sum(t in own for own in split.values()) + 1))
    vector = lambda own: {t: own.count(t) * idf(t) for t in own}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    notice = vector("alpha beta gamma".split())
    cosine = {p: sum(x * notice.get(t, 0) for t, x in vector(own).items()) / norm(vector(own)) / norm(notice) for p, own in split.items()}
    assert found == {p: pytest.approx(c) for p, c in cosine.items() if c >= 0.3} and len(found) > 2


def test_no_files(spark):
    assert licenses.detect_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
