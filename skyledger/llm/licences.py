"""Licence notices in documents, by the Dice coefficient over word bigrams.

Every paragraph of a text is normalised (lower case, letters, digits and dots inside numbers
only) and the runs of words in it are compared with licence templates, so that a notice is
also found within running prose. Two sets of sizes a and b cannot reach a coefficient t
unless b lies between a t / (2 - t) and a (2 - t) / t, which bounds the runs worth a look;
and the best of them start and end with a bigram of the template, since others gain by
losing their ends. The same bound says how many of a template's bigrams a match must hold,
and so names a few of its words of which every match has one; passages without any of them
are left out before bigrams are made.

Related licences share most of their words. So a run must hold the template's version
number, and of runs that overlap only the one closest to its template counts. Built from
Spark's own functions alone.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.texts import identified

# Standard short notices and the distinctive paragraphs of common public licences.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
}

# The text of the first also stands in the second, which adds a clause of its own.
CONTAINED_IN = {"BSD-2-Clause": "BSD-3-Clause", "0BSD": "ISC"}


def _plain(text: Column) -> Column:
    """Lower-cased words, one space apart, in the lines they stand in."""
    return F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}.\n]|\.(?!\p{N}))+", " ")


def _words(line: Column) -> Column:
    return F.split(F.trim(line), " ")


def _bigrams(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in their order."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count), lambda a, b: F.xxhash64(a, b))


def _dice(pairs: Column) -> Column:
    """The coefficient of some bigrams with those of ``template``."""
    shared = F.size(F.array_intersect(pairs, F.col("template")))
    return 2 * shared / (F.size(F.array_distinct(pairs)) + F.size("template"))


def _runs() -> Column:
    """From each of the ``hits`` (positions of the template's bigrams) that starts a match,
    the run with the best coefficient: ``dice``, ``first`` and ``last`` bigram. A run has at
    most ``most`` bigrams, ``needed`` hits or more and one of the ``versions``, if there are any."""
    needed, most = F.col("needed"), F.col("most")

    def from_hit(first: Column, i: Column) -> Column:
        def run(last: Column) -> Column:
            length = last - first + 1
            versioned = (F.size("versions") == 0) | F.arrays_overlap(F.slice("words", first + 1, length + 1), F.col("versions"))
            # Of equal runs the shortest.
            return F.when(versioned, F.struct(_dice(F.slice("pairs", first + 1, length)).alias("dice"), (-last).alias("last")))

        ends = F.filter(F.slice("hits", i + needed, most - needed + 1), lambda last: last - first < most)
        return F.transform(F.array(F.array_max(F.transform(ends, run))), lambda best: F.struct(
            best["dice"].alias("dice"), first.alias("first"), (-best["last"]).alias("last")
        ))[0]

    starts = F.slice("hits", F.lit(1), F.size("hits") - needed + 1)
    return F.filter(F.transform(starts, from_hit), lambda run: run["dice"] >= F.col("least"))


def _versions(template: list[str]) -> list[str]:
    """The template's numbers, with and without a zero at the end: 2 and 2.0."""
    numbers = {re.sub(r"\.0$", "", word) for word in template if re.fullmatch(r"[\d.]+", word)}
    return sorted(numbers | {f"{n}.0" for n in numbers if "." not in n})


def telling_words(template: list[str], least: float) -> set[str]:
    """Words of which every text reaching ``least`` with the template holds at least one.

    Such a text shares at least m t / (2 - t) of the template's m bigrams. Words are taken,
    longest first, until fewer bigrams than that are free of them.
    """
    free = set(zip(template, template[1:]))
    needed = math.ceil(len(free) * least / (2 - least) - 1e-9)
    taken: set[str] = set()
    for word in sorted(set(template), key=lambda w: (-len(w), w)):
        if len(free) < needed:
            break
        taken.add(word)
        free = {pair for pair in free if word not in pair}
    return taken


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row per document and licence found in it: ``doc_id``, ``licence``, ``dice`` (the
    best coefficient, at least ``least``) and ``passages``, how many paragraphs hold it.

    A paragraph is what stands between lines without a letter or digit. A run of its words
    has at most (2 - least) / least times as many bigrams as the template, and must hold a
    number of the template if that has any. Where runs of several licences overlap, those
    with the highest coefficient count; licences equally close are all reported. A licence
    whose text is also part of another's (``CONTAINED_IN``) is reported beside the other only
    if a notice names it by number. Null and empty texts, and passages of one word, match nothing.
    """
    spark = docs.sparkSession
    worded = spark.createDataFrame(
        [(name, text) for name, texts in templates.items() for text in texts], "licence string, template string"
    ).select("licence", _words(_plain(F.translate("template", "\n", " "))).alias("words"))
    # As many rows as templates are given, whatever the corpus.
    telling = [
        (r["licence"], r["words"], sorted(telling_words(r["words"], least)), _versions(r["words"])) for r in worded.collect()
    ]
    m = F.size("template")
    known = (
        spark.createDataFrame(telling, "licence string, words array<string>, telling array<string>, versions array<string>")
        .select("licence", "telling", "versions", F.array_distinct(_bigrams(F.col("words"))).alias("template"))
        .withColumn("needed", F.ceil(m * (least / (2 - least)) - 1e-9).cast("int"))
        .withColumn("most", F.floor(m * ((2 - least) / least) + 1e-9).cast("int"))
    )
    any_telling = sorted({word for _, _, words, _ in telling for word in words})
    plain = identified(docs).select("doc_id", _plain(F.col("text")).alias("text"))
    passages = plain.select("doc_id", F.posexplode(F.split(F.trim("text"), r"\n *\n\s*")).alias("place", "passage"))
    candidates = passages.select("doc_id", "place", F.split(F.trim("passage"), r"\s+").alias("words")).where(
        F.arrays_overlap("words", F.array(*map(F.lit, any_telling)).cast("array<string>"))
    )
    # Generators keep later steps from making bigrams and hits again.
    paired = candidates.select("doc_id", "place", "words", F.explode(F.array(_bigrams(F.col("words")))).alias("pairs"))
    hits = F.filter(
        F.transform("pairs", lambda pair, i: F.when(F.array_contains("template", pair), i)), lambda i: i.isNotNull()
    )
    runs = (
        paired.join(F.broadcast(known), F.arrays_overlap("words", "telling"))
        .select("*", F.explode(F.array(hits)).alias("hits"))
        .where(F.size("hits") >= F.col("needed"))
        .withColumn("least", F.lit(least))
        .select("doc_id", "place", "licence", (F.size("versions") > 0).alias("numbered"), F.inline(_runs()))
    )
    # No run is longer than this, so all that overlap with one start within its reach.
    reach = math.ceil(max(len(words) for _, words, _, _ in telling) * (2 - least) / least)
    near = Window.partitionBy("doc_id", "place").orderBy("first").rangeBetween(-reach, reach)

    def closer(other: Column) -> Column:
        overlaps = (other["first"] <= F.col("last")) & (other["last"] >= F.col("first"))
        return overlaps & (other["dice"] > F.col("dice")) & (other["licence"] != F.col("licence"))

    found = (
        runs.withColumn("near", F.collect_set(F.struct("licence", "dice", "first", "last")).over(near))
        .where(~F.exists("near", closer))
        .groupBy("doc_id", "licence")
        .agg(F.max("dice").alias("dice"), F.count_distinct("place").alias("passages"), F.max("numbered").alias("numbered"))
        .withColumn("all", F.collect_set("licence").over(Window.partitionBy("doc_id")))
    )
    contained = [(F.col("licence") == part) & F.array_contains("all", whole) for part, whole in CONTAINED_IN.items()]
    return found.where(F.col("numbered") | ~reduce(or_, contained)).select("doc_id", "licence", "dice", "passages")
