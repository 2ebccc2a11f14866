"""Find licence notices by Dice similarity over word bigrams.

A passage (a line, or a whole short text such as a licence file) is normalised
to lower-case words and compared with known notices. The Dice coefficient of
two bigram sets can only reach the threshold when their sizes are close, so a
passage's word count rules out most notices before any bigram is made.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

THRESHOLD = 0.8
# Usual notices by SPDX identifier; a key may list several wordings.
NOTICES: Mapping[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
NOT_WORD = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def bigrams(tokens: Column) -> Column:
    """Distinct pairs of neighbouring words; fewer than two words have none."""
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(tokens) - 1, F.lit(0))))


def notice_table(spark: SparkSession, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """One row per wording: ``licence, notice, pairs`` with its bigram set."""
    rows = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("notice")) for name, texts in notices.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("pairs", bigrams(words(F.col("notice"))))


def needles(known: list[dict], reach: float) -> str:
    """A pattern that every text with a match contains: a few of each notice's longest words.

    A match has at least ``n / reach`` of a notice's ``n`` bigrams. Of any set with more
    bigrams than may be missing one is there, and with it that bigram's longer word.
    """
    found = set()
    for notice in known:
        missing = notice["n"] - math.ceil(notice["n"] / reach - 1e-9)
        longer = [max(pair.split(" "), key=len) for pair in notice["pairs"]]
        found.update(sorted(longer, key=len, reverse=True)[:missing + 1])
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(found))})(?![\p{{L}}\p{{N}}])"


def scan_licences(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, threshold: float = THRESHOLD,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence notice found: ``doc_id, line, passage, licence, dice``.

    Every line is compared, and every whole text of more than one line (``line``
    is then null). A passage reports its most similar notice, ties to the
    smaller name; ``line`` counts from 0. Null and empty texts hold no notice,
    repeated rows report theirs each. Other columns are ignored.
    """
    known = [row.asDict() for row in notice_table(docs.sparkSession, notices).select(
        "licence", F.size("pairs").alias("n"), "pairs").collect()]
    # A set of b bigrams can match one of a bigrams only for a*t/(2-t) <= b <= a*(2-t)/t.
    reach = (2 - threshold) / threshold
    least = min(k["n"] for k in known) / reach

    def closest(pairs: Column) -> Column:
        """The most similar notice of a bigram set; null when the sizes rule out all."""
        def dice(notice: dict) -> Column:
            shared = F.size(F.array_intersect(pairs, F.array(*[F.lit(p) for p in notice["pairs"]])))
            score = 2 * shared / (F.size(pairs) + notice["n"])
            return F.when(F.size(pairs).between(notice["n"] / reach, notice["n"] * reach),
                          F.struct((-score).alias("order"), F.lit(notice["licence"]).alias("licence")))

        return F.array_min(F.array(*[dice(k) for k in known]))

    # Most texts name no licence at all; one search over them spares the rest of the work.
    named = docs.where(F.lower(text).rlike(needles(known, reach)))
    lines = F.transform(F.split(text, "\n"), lambda p, i: F.struct(i.alias("line"), p.alias("passage")))
    whole = F.filter(F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col(text).alias("passage"))),
                     lambda p: F.instr(p["passage"], "\n") > 0)
    # Characters bound the bigrams from above.
    passages = named.select(F.col(doc_id).alias("doc_id"), F.inline(F.concat(lines, whole))).where(
        F.length("passage") >= 2 * least)
    # Each step is a transform of a one-element array, so that the next can use its result many times
    # and Spark still computes it once.
    sets = F.transform(F.array(words(F.col("passage"))), bigrams)
    found = F.filter(F.transform(sets, closest), lambda best: -best["order"] >= threshold)
    return passages.select("doc_id", "line", "passage", F.inline(found)).select(
        "doc_id", "line", "passage", "licence", (-F.col("order")).alias("dice"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences its notices name and the best similarity found."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_licences(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.count("*").alias("n_notices"), F.max("dice").alias("dice"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "dice")
