"""Detect the licence of files from notices in them, and from licence files above them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.contamination import words
from clickwise.llm.staging import staged

SIMILARITY = 0.6
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)[^/]*$"
WINDOWS = (8, 11, 16, 23, 32, 45, 64, 90)  # words of a text compared with a notice at a time
STEPS = 4  # windows begin at every quarter of their length

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
# Notices as they stand in file headers, and titles of licence files, by SPDX licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0-or-later", _GNU.format("General Public License", "3")),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0-or-later", _GNU.format("General Public License", "2")),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License", "3")),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _frequencies(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """In how many texts each term of the vocabulary stands."""
    # A written table has a known size, so Spark sends it to all tasks if it is small and moves words only if not.
    held = texts.select(F.explode(F.array_distinct("terms")).alias("term")).join(staged(vocabulary, "licence-terms"), "term", "left_semi")
    return held.groupBy("term").agg(F.count("*").alias("texts"))


def notice_similarity(files: DataFrame, notices: list[tuple[str, str]], similarity: float = SIMILARITY) -> DataFrame:
    """Files with a passage that resembles a notice: path, licence and the TF-IDF cosine.

    A text is one run of words, whatever its lines, and a notice is compared with
    windows a little longer than itself. Terms weigh more the fewer texts hold them.
    A window reaches the threshold only if it holds one of a notice's heavy terms,
    since the others alone are too short a vector; so only windows around these
    are compared.
    """
    spark = files.sparkSession
    texts = files.select("path", words(F.col("text")).alias("terms")).where(F.size("terms") > 0)
    templates = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    templates = templates.select("notice", "license", words(F.col("text")).alias("terms"))
    terms = templates.select("notice", "license", F.size("terms").alias("n"), F.explode("terms").alias("term")).groupBy("notice", "license", "n", "term").agg(F.count("*").alias("tf"))
    total = files.count()
    rarity = lambda count: F.log((F.lit(total) + 2) / (F.coalesce(count, F.lit(0)) + 1))
    frequency = _frequencies(texts, terms.select("term").distinct())
    listed = [r.asDict() for r in terms.join(frequency, "term", "left").withColumn("weight", F.col("tf") * rarity("texts")).collect()]  # as many rows as the notices have words
    heavy, units = set(), []
    for notice in {r["notice"] for r in listed}:
        own = sorted((r for r in listed if r["notice"] == notice), key=lambda r: (-r["weight"], r["term"]))
        left = squared = sum(r["weight"] ** 2 for r in own)
        size = next((w for w in WINDOWS if (1 - 1 / STEPS) * w >= own[0]["n"]), WINDOWS[-1])
        for r in own:
            if left >= similarity**2 * squared:
                heavy.add((size, r["term"]))
            left -= r["weight"] ** 2
            units.append((notice, r["license"], size, r["term"], r["weight"] / max(squared, 1e-9) ** 0.5))
    units = staged(spark.createDataFrame(units, "notice int, license string, size int, term string, share double"), "licence-weights")

    starts = []
    for size in sorted({s for s, _ in heavy}):
        named = F.array(*(F.lit(t) for s, t in sorted(heavy) if s == size))
        step = max(1, size // STEPS)
        found = F.transform("terms", lambda t, i: F.when(F.array_contains(named, t), F.floor(i / step).cast("int") * step))
        around = F.flatten(F.transform(F.array_distinct(F.array_compact(found)), lambda at: F.array(*(F.greatest(at - k * step, F.lit(0)) for k in range(STEPS)))))
        starts.append(F.transform(F.array_distinct(around), lambda at: F.struct(F.lit(size).alias("size"), at.alias("start"))))
    heavy_terms = F.array(*map(F.lit, sorted({t for _, t in heavy})))
    close = texts.where(F.arrays_overlap("terms", heavy_terms)).select("path", "terms", F.explode(F.concat(*starts)).alias("window"))
    close = staged(close.select("path", "window.*", F.slice("terms", F.col("window.start") + 1, F.col("window.size")).alias("terms")), "licence-windows")
    known = _frequencies(texts, close.select(F.explode("terms").alias("term")).distinct()).select("term", rarity("texts").alias("idf"))

    at = ["path", "size", "start"]
    counted = close.select(*at, F.explode("terms").alias("term")).groupBy(*at, "term").agg(F.count("*").alias("tf"))
    weighed = staged(counted.join(known, "term").select(*at, "term", (F.col("tf") * F.col("idf")).alias("weight")), "licence-terms")
    norms = weighed.groupBy(*at).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = weighed.join(F.broadcast(units), ["size", "term"]).groupBy(*at, "notice", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    scored = dots.join(norms, at).select("path", "license", (F.col("dot") / F.col("norm")).alias("similarity"))
    return scored.where(F.col("similarity") >= similarity)


def _folder(path: str) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def detect_licenses(
    files: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY
) -> DataFrame:
    """Licence of each file: by its own best notice, else by the nearest folder above with a licence file.

    ``files`` has a unique ``path`` and ``text``. One row per file: ``license``, null if
    none is found; ``similarity`` of the notice; and ``found_in``, the file's own path
    or the folder it inherits from. Of equally good licences the first by name
    counts. Null and empty texts have no notice of their own; a null path inherits
    nothing; extra columns are ignored.
    """
    best = F.min_by(F.struct("license", "similarity"), F.struct(-F.round("similarity", 9), "license"))
    own = staged(notice_similarity(files, notices, similarity).groupBy("path").agg(best.alias("own")), "own-licences")
    held = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_folder("path").alias("above")).agg(
        F.max_by("own", F.struct("own.similarity", "path")).alias("inherited")
    )
    # Folders, not files, look upwards: a folder with many files asks once.
    folders = files.select(_folder("path").alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(held, "above")
    nearest = nearest.groupBy("folder").agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("from"))
    found = files.select("path", _folder("path").alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    return found.select(
        "path",
        F.coalesce("own.license", "from.inherited.license").alias("license"),
        F.coalesce("own.similarity", "from.inherited.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("found_in"),
    )
