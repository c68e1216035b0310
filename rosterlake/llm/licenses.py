"""Scan for licence notices and texts.

Templates are compared with overlapping windows of a document. A template of n
words gets windows of 1.5 n words that start every n / 2 words, so each copy
lies wholly in one of them and makes up at least half of its shingles, or a
third if the template has only three words. MinHash bands of one value each
retrieve the templates of a window: with 28 bands a template that makes up a
third of a window's shingles is missed once in 85,000 times. Exact containment of the template's shingles in the window decides.

Windows without any of a template's indispensable words can't reach the
containment and are not hashed: without these words too few of the template's
shingles are left.

Everything is a DataFrame expression in narrow passes; only matches are
grouped, by document. The templates are a few texts that the caller names.

Null and empty texts have no notices. Repeated notices of a document count
once a licence; repeated documents are each scanned but share their doc_id's
result. Other columns are ignored. No documents give no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE, BANDS = 3, 28

#: Licence or reservation -> how its notices are worded.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    # The notice that source files carry is the same for all versions.
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "reserved": ["All rights reserved"],
}


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(run: Column) -> Column:
    """Hashes of the different runs of three words; a shorter text has none."""
    starts = F.sequence(F.lit(1), F.size(run) - SHINGLE + 1)
    return F.when(F.size(run) >= SHINGLE, F.array_distinct(
        F.transform(starts, lambda at: F.xxhash64(F.slice(run, at, SHINGLE)))))


def bands(hashes: Column) -> Column:
    """One MinHash value for each of the bands, tied to its band."""
    def smallest(band: int) -> Column:
        return F.xxhash64(F.lit(band), F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band)))))

    return F.array(*map(smallest, range(BANDS)))


def indispensable(text: str, containment: float) -> set[str]:
    """Words of which a match has at least one: without them fewer shingles than needed are left."""
    run = re.findall(r"[^\W_]+", text.lower())
    left = {tuple(run[i:i + SHINGLE]) for i in range(len(run) - SHINGLE + 1)}
    needed, chosen = containment * len(left), set()
    while left and len(left) >= needed:
        uses = Counter(word for shingle in left for word in set(shingle))
        best = max(uses, key=lambda word: (len(word) > 5, uses[word], len(word), word))
        chosen.add(best)
        left = {shingle for shingle in left if best not in shingle}
    return chosen


def notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, containment: float = 0.8) -> DataFrame:
    """(doc_id, license, start, containment): the best window for each licence that a document names."""
    spark = docs.sparkSession
    rows = [(name, text, len(re.findall(r"[^\W_]+", text))) for name, texts in (templates or NOTICES).items() for text in texts]
    if short := [text for _, text, n in rows if n < SHINGLE]:
        raise ValueError(f"templates need at least {SHINGLE} words: {short}")
    known = (spark.createDataFrame(rows, "license string, text string, length int")
             .select("license", "length", shingles(words(F.col("text"))).alias("template"))
             .withColumn("band", F.explode(bands(F.col("template")))))
    marks = sorted(set().union(*(indispensable(text, containment) for _, text, _ in rows)))
    lengths = sorted({n for *_, n in rows})

    def windows(n: int) -> Column:
        size = math.ceil(1.5 * n)
        starts = F.sequence(F.lit(0), F.greatest(F.size("w") - n, F.lit(0)), F.lit(size - n + 1))
        return F.transform(starts, lambda at: F.struct(F.lit(n).alias("length"), at.alias("start"),
                                                       F.slice("w", at + 1, size).alias("run")))

    marked = F.filter(F.concat(*map(windows, lengths)), lambda x: F.arrays_overlap(x["run"], F.array(*map(F.lit, marks))))
    hashed = (docs.select("doc_id", "text").filter(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(marks)})(?![\p{{L}}\p{{N}}])"))
              .select("doc_id", words(F.col("text")).alias("w")).select("doc_id", F.explode(marked).alias("x"))
              .select("doc_id", "x.length", "x.start", shingles(F.col("x.run")).alias("hashes"))
              .filter(F.col("hashes").isNotNull()))
    found = (hashed.withColumn("band", F.explode(bands(F.col("hashes")))).join(F.broadcast(known), ["length", "band"])
             .withColumn("containment", F.size(F.array_intersect("template", "hashes")) / F.size("template"))
             .filter(F.col("containment") >= containment))
    best = F.max(F.struct("containment", (-F.col("start")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", (-F.col("best.before")).alias("start"), "best.containment")


def license_report(docs: DataFrame, templates: dict[str, list[str]] | None = None, containment: float = 0.8) -> DataFrame:
    """Per document its licences in alphabetical order, none for most."""
    found = (notices(docs, templates, containment).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("license")).alias("licenses"), F.min("start").alias("first_word")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), "first_word"))
