"""Which licence a file is under: by notices in its own text, or by the licence file of its nearest directory."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventml.llm.common import checkpointed

#: Usual notices and openings of licence files by SPDX identifier. They may stand anywhere in a text, over several lines.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,"
                   " REPRODUCTION, AND DISTRIBUTION"],
    "MIT": ["Released under the MIT License.", "This software is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met:", "Licensed under the BSD 3-Clause License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, either"
                " version 3 of the License, or",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|notice|unlicense)(?:[.-][^/]*)?$"
LIKENESS = 0.8


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda t: t != "")


def _template_words() -> dict[tuple[str, int], list[str]]:
    """The words of each notice by licence and number, cut as in texts."""
    return {(licence, n): [w for w in re.split(r"[^\w.]+|\.(?=\s|$)", notice.lower()) if w]
            for licence, notices in TEMPLATES.items() for n, notice in enumerate(notices)}


def _telling(words: list[str], weight: dict[str, float], likeness: float) -> set[str]:
    """Terms of which all words that are alike enough must hold one: without them the cosine can't reach the limit."""
    parts = sorted(((words.count(t) * weight[t]) ** 2, t) for t in set(words))
    room, telling = likeness ** 2 * sum(p for p, _ in parts), set()
    for part, term in parts:
        room -= part
        if room <= 0:
            telling.add(term)
    return telling


def notices(files: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """``file, licence, cosine``: the notice that some words in a row of each file's text are most like; no row without one.

    A notice is compared with as many words, wherever a telling term of it stands: as far before and after that term
    as in the notice, across line breaks. Terms are weighted by how few texts have them. ``files`` has ``file, text``,
    ``file`` naming each row; null texts have no notice.
    """
    templates = _template_words()
    vocabulary = sorted({w for words in templates.values() for w in words})
    split = F.array_intersect(_terms(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counted = dict(files.select(F.explode(split).alias("term")).groupBy("term").count().collect())  # the vocabulary at most
    most = 1 + max(counted.values(), default=0)
    weight = {t: 1 + math.log(most / (1 + counted.get(t, 0))) for t in vocabulary}
    unknown = F.lit(sum(weight.values()) / len(weight))
    spark, parts, places = files.sparkSession, [], []
    for (licence, n), words in templates.items():
        norm = math.sqrt(sum((words.count(t) * weight[t]) ** 2 for t in set(words)))
        parts += [(licence, n, t, words.count(t) * weight[t] / norm) for t in sorted(set(words))]
        telling = _telling(words, weight, likeness)
        places += [(licence, n, len(words), at, t) for at, t in enumerate(words) if t in telling]
    # as long as the notices above
    parts = F.broadcast(spark.createDataFrame(parts, "licence string, notice int, term string, part double"))
    anchors = F.broadcast(spark.createDataFrame(places, "licence string, notice int, size int, at int, term string"))
    weights = F.broadcast(spark.createDataFrame(list(weight.items()), "term string, weight double"))

    telling = sorted({p[-1] for p in places})
    held = files.where(F.lower("text").rlike(rf"\b(?:{'|'.join(map(re.escape, telling))})\b")).select("file", _terms(F.col("text")).alias("words"))
    found = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("term"), i.alias("place"))), lambda w: w.term.isin(telling))
    start = F.greatest(F.col("place") - F.col("at"), F.lit(0))
    window = ["file", "licence", "notice", "start"]
    windows = (held.select("file", "words", F.inline(found)).join(anchors, "term")
               .select("file", "licence", "notice", start.alias("start"), F.slice("words", start + 1, F.col("size")).alias("words"))
               .dropDuplicates(window))
    # one row for each term of a window
    terms = (windows.select(*window, F.explode("words").alias("term")).groupBy(*window, "term").agg(F.count("*").alias("times"))
             .join(weights, "term", "left").join(parts, ["licence", "notice", "term"], "left")
             .withColumn("value", F.col("times") * F.coalesce("weight", unknown)))
    cosine = F.sum(F.col("value") * F.col("part")) / F.sqrt(F.sum(F.col("value") * F.col("value")))
    alike = terms.groupBy(*window).agg(F.round(cosine, 9).alias("cosine")).where(F.col("cosine") >= likeness)
    return alike.groupBy("file").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("file", "best.licence", "best.cosine")


def scan(files: DataFrame, likeness: float = LIKENESS, id_col: str = "doc_id", path_col: str = "path",
         text_col: str = "text") -> DataFrame:
    """The licence of every file: ``doc_id, path, licence, cosine, found_in``.

    ``found_in`` is the file's own path, or that of the licence file in the
    nearest directory above it that has one, or null with no licence at all. A
    null path inherits nothing. Repeated rows each get their row.
    """
    rows = files.select(F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = rows.withColumn("file", F.xxhash64("doc_id", "path", "text"))
    found = checkpointed(notices(named.select("file", "text"), likeness))
    own = checkpointed(named.drop("text").join(found, "file", "left").drop("file"))
    folder = F.regexp_replace("path", "[^/]*$", "")
    folders = (own.where(F.col("licence").isNotNull() & F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
               .groupBy(folder.alias("folder")).agg(F.max(F.struct("cosine", "licence", "path")).alias("from")))
    # folders, not files, look for their ancestors, so a folder full of files is one row
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.concat(
        F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")))
    nearest = (own.where("licence IS NULL AND path IS NOT NULL").select(folder.alias("folder")).distinct()
               .select(F.col("folder").alias("below"), F.explode(above).alias("folder")).join(folders, "folder")
               .groupBy("below").agg(F.max_by("from", F.length("folder")).alias("from")))
    nearest = checkpointed(nearest)  # as a table of its own, so that a folder with most of the files can be split in the join
    return own.withColumn("below", folder).join(nearest, "below", "left").select(
        "doc_id", "path", F.coalesce("licence", "from.licence").alias("licence"), F.coalesce("cosine", "from.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.path")).alias("found_in"))
