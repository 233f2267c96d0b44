"""License scans: MinHash bands over overlapping text windows, verified by shingle containment.

Texts and notices become sequences of five-word shingles. For a notice of n shingles, a
text is cut into windows of 2n, one every n shingles, so that one of them holds the notice
whole wherever it stands. At least half of that window's shingles are then the notice's.
Window and notice are compared by ``BANDS`` minima, their shingles with the smallest hash
under as many keys, and one that agrees retrieves the notice: an unchanged one is missed
with a probability under 1e-6, one with a fifth of its shingles changed under 2e-4. What is
retrieved is verified by exact containment. Only windows that hold a minimum of some
notice are built, as no others can agree. Of related licenses whose notices match the same
place, the one with the highest containment counts. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.tables import stored, table

BANDS = 20
WORDS = 5
CONTAINED = 0.8
#: Notices of two licenses are related if they share this part of the shorter one's shingles.
RELATED = 0.5
#: Whole license texts, one file for each SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"
TAG = "SPDX-License-Identifier:"

#: Public license notices by SPDX identifier: short statements and standard headers.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def once(column: F.Column) -> F.Column:
    """A generated column, so that later expressions read its value instead of repeating its computation."""
    return F.explode(F.array(column))


def notices() -> list[tuple[str, str]]:
    """Short notices and whole license texts, as rows of license and notice."""
    return [*TEMPLATES, *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]


def word_array(text: F.Column) -> F.Column:
    """Words of a text (letters and digits, lower case)."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def with_shingles(df: DataFrame, text: str) -> DataFrame:
    """Add ``shingles``: hashes of all runs of five words; shorter texts give one."""
    hashed = F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, WORDS)]))
    hashed = F.slice(hashed, 1, F.greatest(F.size("_words") - WORDS + 1, F.lit(1)))
    return df.select("*", once(word_array(F.col(text))).alias("_words")).select("*", once(hashed).alias("shingles")).drop("_words")


def minimum(column: str, band: int) -> F.Column:
    """The element with the smallest hash under the key of one band."""
    return F.array_min(F.transform(column, lambda h: F.struct(F.xxhash64(h, F.lit(band)).alias("hash"), h.alias("part"))))["part"]


def minima(column: str) -> F.Column:
    """One minimum a band."""
    return F.array(*[minimum(column, band) for band in range(BANDS)])


def tagged_licenses(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Licenses named by SPDX lines; each identifier of an expression counts, without "only" and "or later"."""
    tagged = documents.where(F.contains(text, F.lit(TAG)))
    parts = tagged.select(key, text, F.posexplode(F.split(text, TAG)).alias("nth", "after")).where("nth > 0")
    before = F.filter(word_array(F.call_function("substring_index", F.col(text), F.lit(TAG), F.col("nth"))), lambda w: w != "")
    stated = F.regexp_extract("after", r"^[ \t]*([^\r\n]*)", 1)
    item = r"[A-Za-z0-9][A-Za-z0-9.-]*"
    stated = F.regexp_extract(stated, rf"^(\(*{item}\+?\)*(?:\s+(?:AND|OR|WITH)\s+\(*{item}\+?\)*)*)", 1)
    names = F.split(F.regexp_replace(stated, rf"\s+WITH\s+{item}|[()]", ""), r"\s+(?:AND|OR)\s+")
    name = F.regexp_replace("name", r"(-only|-or-later|\+)$", "")
    found = parts.select(key, F.size(before).alias("position"), F.explode(names).alias("name")).where("name <> ''")
    return found.select(key, name.alias("license"), F.lit(1.0).alias("containment"), "position")


def scan_licenses(documents: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices in each text.

    ``templates`` has ``license`` and ``notice`` and is small enough to broadcast. Returns
    ``key``, ``license``, ``containment`` (largest share of a notice's shingles found in
    one place) and ``position`` (word at which the first such notice starts). SPDX lines
    count as whole notices. Texts without a notice, null and empty texts return no row.
    """
    known = with_shingles(templates, "notice").select(
        F.xxhash64("license", "notice").alias("notice"), "license", "shingles", F.size("shingles").alias("length")
    )
    known = stored(known.withColumn("wanted", F.array_distinct("shingles")), "license-notices")
    bands = stored(known.select("notice", "length", F.posexplode(minima("shingles")).alias("band", "part")), "license-bands")
    any_part = F.array(*[F.lit(r[0]) for r in bands.select("part").distinct().collect()]).cast("array<bigint>")
    texts = with_shingles(documents.select(key, text), text).where(F.arrays_overlap("shingles", any_part)).select(key, "shingles")
    texts = stored(texts, "license-texts")
    places = texts.select(key, F.posexplode("shingles").alias("place", "part")).join(F.broadcast(bands.select("length", "part").distinct()), "part")
    nth = F.floor(F.col("place") / F.col("length"))
    windows = places.select(key, "length", F.explode(F.array(nth, nth - 1)).alias("nth")).where("nth >= 0").distinct()
    window = F.slice("shingles", (F.col("nth") * F.col("length")).cast("int") + 1, 2 * F.col("length"))
    signed = windows.join(texts, key).select(key, "length", "nth", once(window).alias("window"))
    signed = signed.select(key, "length", "nth", F.posexplode(minima("window")).alias("band", "part"))
    retrieved = signed.join(F.broadcast(bands), ["length", "band", "part"]).select(key, "notice", "nth").distinct()

    wanted = known.select("notice", "license", "length", "wanted")
    found = retrieved.join(texts, key).join(F.broadcast(wanted), "notice").withColumn("window", window)
    found = found.select(key, "notice", "license", "length", "nth", "window", F.size("wanted").alias("size"), once(F.array_intersect("window", "wanted")).alias("shared"))
    found = found.where(F.size("shared") >= CONTAINED * F.col("size"))
    start = F.col("nth") * F.col("length") + F.array_position("window", F.col("shared")[0]) - 1
    found = found.select(key, "notice", "license", start.alias("start"), (start + F.col("length")).alias("end"), (F.size("shared") / F.col("size")).alias("containment"))
    found = stored(found, "license-matches")

    one, other = wanted.alias("one"), wanted.alias("other")
    common = F.size(F.array_intersect("one.wanted", "other.wanted")) / F.least(F.size("one.wanted"), F.size("other.wanted"))
    related = one.join(F.broadcast(other), (F.col("one.license") != F.col("other.license")) & (common >= RELATED))
    related = related.select(F.col("one.notice").alias("notice"), F.col("other.notice").alias("rival"))
    rivals = found.select(key, F.col("notice").alias("rival"), F.col("start").alias("_start"), F.col("end").alias("_end"), F.col("containment").alias("_best"))
    rivals = rivals.join(F.broadcast(related), "rival").drop("rival")
    better = (F.col("_best") > F.col("containment")) & (F.col("_start") < F.col("end")) & (F.col("start") < F.col("_end"))
    rivals = rivals.withColumnsRenamed({key: "_key", "notice": "_notice"})
    found = found.join(rivals, (F.col(key) == F.col("_key")) & (F.col("notice") == F.col("_notice")) & better, "left_anti")
    found = found.select(key, "license", "containment", F.col("start").alias("position"))
    found = found.union(tagged_licenses(documents, key, text))
    return found.groupBy(key, "license").agg(F.max("containment").alias("containment"), F.min("position").cast("long").alias("position"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    templates = spark.createDataFrame(notices(), "license string, notice string")
    return scan_licenses(table(spark, folder, "documents").select("doc_id", "text"), templates)
