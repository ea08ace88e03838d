"""Which licence each file is under, from its own notice or a licence file above it.

Lines are compared with notices of known licences by the cosine of their TF-IDF vectors.
A word's weight comes from the number of files that hold it, whether it is in a notice or
not.  Only lines that hold one of a notice's telling words are compared: what the other
words of the notice can add to the cosine is below the limit, so no match is lost.  A
notice can be wrapped over several lines, so from each line on as many words as a notice
has are compared, too.  So is a licence file as a whole.

Versions and variants of a licence differ in a word or two, which hardly lowers the cosine.
A match therefore also needs the notice's name and version, and no variant's word besides.

A file without a notice takes the licence of the licence file in the nearest directory
above it.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
from functools import reduce
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.components import stored, stored_small

# Notices by licence, as they are commonly written.
NOTICES = (
    ("all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
LEAST_COSINE = 0.75
# Words that tell a licence from its variants.  A text that holds one must match a notice with it.
VARIANTS = ("affero", "lesser", "nc", "nd", "noncommercial", "noderivatives", "noderivs", "sa", "sharealike")
# Words by which a notice names its licence and version.  A text must hold all that the notice has.
NAMES = (*VARIANTS, "apache", "bsd", "mit", "mozilla", "gnu", "1", "2", "3", "4")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([-.]\w+)*$"
NO_WORD = r"[^a-z0-9]+"


def _words(text: str) -> list[str]:
    return [w for w in re.split(NO_WORD, text.lower()) if w]


def _table(df: DataFrame, names: str, rows: list[tuple]) -> DataFrame:
    """A small table of constants, one row per tuple."""
    columns = names.split()
    structs = [F.struct(*(F.lit(v).alias(c) for v, c in zip(row, columns, strict=True))) for row in rows]
    return df.sparkSession.range(1).select(F.inline(F.array(*structs)))


def word_weights(files: DataFrame, total: int) -> DataFrame:
    """(word, weight): the inverse document frequency over all ``total`` files of each of their words."""
    held = F.array_distinct(F.split(F.lower("text"), NO_WORD))
    counts = files.select(F.explode(held).alias("word")).where("word <> ''").groupBy("word").count()
    return stored(counts.select("word", (1 + F.log((F.lit(total) + 1) / (F.col("count") + 1))).alias("weight")))


def notice_weights(weights: DataFrame, total: int) -> dict[str, float]:
    """The weights of the words in the notices, also of those that no file holds."""
    words = sorted({w for _, text in NOTICES for w in _words(text)})
    # One row per word of the notices.
    found = {r.word: r.weight for r in weights.where(F.col("word").isin(words)).collect()}
    return {w: found.get(w, 1 + log(total + 1)) for w in words}


def notice_vectors(weights: dict[str, float]) -> list[dict[str, float]]:
    """Each notice as a vector of length one."""
    out = []
    for _, text in NOTICES:
        words = _words(text)
        vector = {w: words.count(w) * weights[w] for w in words}
        length = sqrt(sum(x * x for x in vector.values()))
        out.append({w: x / length for w, x in vector.items()})
    return out


def telling_words(vectors: list[dict[str, float]], cosine: float) -> list[str]:
    """Words of which a text must hold one to reach the cosine with any notice."""
    telling = set()
    for vector in vectors:
        rest = 1.0
        for word, x in sorted(vector.items(), key=lambda item: (-item[1], item[0])):
            if rest < cosine**2 * 0.999:
                break
            telling.add(word)
            rest -= x * x
    return sorted(telling)


def wrapped_notices(pattern: str) -> Column:
    """From each line on, the next words in the number of each notice, if they pass the line's end.

    Reads the column ``lines`` (line, told).  Only words among which the pattern occurs are
    kept, and only lines near one that is told are looked at, so the rest of a long text
    takes neither time nor memory.
    """
    lengths = sorted({len(_words(text)) for _, text in NOTICES})
    longest = lengths[-1]

    def from_line(line: Column, at: Column) -> Column:
        # Single places are read, as slicing copies the whole array for each line.
        following = [F.get("lines", at + n) for n in range(longest)]
        near = reduce(Column.__or__, (F.coalesce(x["told"], F.lit(False)) for x in following))
        text = F.concat_ws(" ", *(x["line"] for x in following))
        words = F.filter(F.split(text, NO_WORD), lambda word: word != "")
        own = F.size(F.filter(F.split(line["line"], NO_WORD), lambda word: word != ""))
        # The words are in an array of one, so that they are found once for all lengths.
        cut = F.transform(F.array(F.struct(own.alias("own"), F.slice(words, 1, longest).alias("words"))), lambda x: F.filter(
            F.array(*(F.when((x["own"] < n) & (F.size(x["words"]) > x["own"]), F.array_join(F.slice(x["words"], 1, n), " ")) for n in lengths)),
            lambda part: part.rlike(pattern),
        ))
        # A line as long as the longest notice holds it whole.
        return F.when(near & (own < longest), F.array_distinct(F.flatten(cut))).otherwise(F.array())

    return F.flatten(F.transform("lines", from_line))


def own_licences(files: DataFrame) -> DataFrame:
    """(path, licence, cosine) of the files whose text holds a notice.

    Of several notices the closest counts, ties going to the licence that sorts first.
    """
    total = files.count()
    weights = word_weights(files, total)
    vectors = notice_vectors(notice_weights(weights, total))
    pattern = rf"(?<![a-z0-9])(?:{'|'.join(telling_words(vectors, LEAST_COSINE))})(?![a-z0-9])"
    lowered = F.lower("text")
    lines = F.transform(
        F.filter(F.split(lowered, r"[\r\n]+"), lambda line: line.rlike("[a-z0-9]")),
        lambda line: F.struct(line.alias("line"), line.rlike(pattern).alias("told")),
    )
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array(lowered)).otherwise(F.array())
    parts = F.concat(F.filter("lines", lambda line: line["told"])["line"], wrapped_notices(pattern), whole)
    told = files.where(lowered.rlike(pattern)).select("path", "text", lines.alias("lines")).select(
        "path", F.posexplode(parts).alias("part", "line")
    )
    words = stored(
        told.select("path", "part", F.explode(F.split("line", NO_WORD)).alias("word")).where("word <> ''")
        .groupBy("path", "part", "word").count()
    )
    known = stored_small(weights.join(words.select("word").distinct(), "word", "left_semi"))
    notices = F.broadcast(_table(files, "word licence notice share names", [
        (w, NOTICES[i][0], i, x, len(v.keys() & set(NAMES))) for i, v in enumerate(vectors) for w, x in v.items()
    ]))
    weighed = words.join(known, "word").withColumn("value", F.col("count") * F.col("weight"))
    variants = F.count_if(F.col("word").isin(*VARIANTS))
    lengths = weighed.groupBy("path", "part").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"), variants.alias("variants"))
    products = weighed.join(notices, "word").groupBy("path", "part", "licence", "notice", "names").agg(
        F.sum(F.col("value") * F.col("share")).alias("product"),
        variants.alias("shared_variants"), F.count_if(F.col("word").isin(*NAMES)).alias("shared_names"),
    )
    return (
        products.where("shared_names = names").join(lengths, ["path", "part"]).where("shared_variants = variants")
        .withColumn("cosine", F.col("product") / F.col("length")).where(F.col("cosine") >= LEAST_COSINE).groupBy("path")
        .agg(F.min_by(F.struct("licence", "cosine"), F.struct(-F.round("cosine", 9), F.col("licence"))).alias("best"))
        .select("path", "best.licence", "best.cosine")
    )


def directory(path: Column | str) -> Column:
    """The path up to its last slash, without it; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licences(files: DataFrame) -> DataFrame:
    """(path, licence, cosine, inherited_from) for every row of ``files`` (path, text).

    ``inherited_from`` is the licence file that a file without a notice of its own falls
    under; ``cosine`` is null then.  Files under no licence have nulls.  Rows that share a
    path count as one file.  A null path has no licence, and a null text no notice.  Other
    columns are ignored.
    """
    files = files.select("path", "text")
    own = stored(own_licences(files.where("path is not null and text is not null")))
    # The licence file of a directory; of several the one that sorts first.
    granted = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory("path").alias("above")).agg(
        F.min(F.struct("path", "licence")).alias("file")
    )
    folders = files.where("path is not null").select(directory("path").alias("folder")).distinct()
    depth = F.size(F.split("folder", "/"))
    above = F.transform(F.sequence(F.lit(0), depth), lambda n: F.array_join(F.slice(F.split("folder", "/"), F.lit(1), n), "/"))
    # Stored, with one row per folder: adaptive execution can split a folder of many files.
    inherited = stored(
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
        .groupBy("folder").agg(F.max_by("file", F.length("above")).alias("file"))
    )
    return (
        files.select("path", directory("path").alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
        .select(
            "path", F.coalesce("licence", "file.licence").alias("licence"), "cosine",
            F.when(F.col("licence").isNull(), F.col("file.path")).alias("inherited_from"),
        )
    )
