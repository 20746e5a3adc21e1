"""Licence notices in texts, by a trained classifier of paragraphs and a comparison with known notices.

The classifier is a multinomial logistic regression over pairs of neighbouring words. Its training and
its scores are DataFrame operations: word pairs are joined with the model's weights and summed.
"""

from __future__ import annotations

import json
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.llm.common import id_and_text, read_table, stored

UNKNOWN = "unknown"
#: Notices by which each licence family is recognised.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU LGPL v3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "isc": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}
#: Ordinary sentences that share words with notices.
CONFUSABLE = [
    "He lost his driving license under the bridge.",
    "The general public was asked to use this source of water.",
    "You may not use this door except in an emergency.",
    "The terms of the agreement were published by the city.",
    "She was granted permission to copy the work free of charge.",
    "The version of the story in this file is subject to change.",
]
VARIANTS = 40
#: In training, the ordinary text of all documents weighs as much as that of so many.
ORDINARY_WEIGHT = 500
FALSE_ALARMS = 0.0001
MIN_SIMILARITY = 0.8
#: A notice may be wrapped over so many lines of at most so many characters.
NOTICE_LINES = 8
WRAPPED_LINE = 120


def word_pairs(text: Column) -> Column:
    """Neighbouring words of a text in lower case, each pair joined by a space."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``doc_id``, ``paragraph`` (its place, from 0) and ``text`` of each line that isn't empty."""
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    return rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where("text != ''")


def _wrapped(lines: Column, min_similarity: float) -> Column:
    """``start``, ``lines`` and ``text`` of neighbouring short lines, joined, near which some notice's word pairs are."""
    templates = []
    for text in (text for family in NOTICES.values() for text in family):
        words = re.findall("[a-z0-9]+", text.lower())
        templates.append(sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}))
    literal = F.array(*[F.array(*map(F.lit, pairs)) for pairs in templates])
    vocabulary = F.array(*map(F.lit, sorted(set().union(*templates))))
    short = F.transform(lines, lambda x: F.when(F.length(x) <= WRAPPED_LINE, x).otherwise(""))

    def near_notice(start: Column) -> Column:
        pairs = F.array_intersect(word_pairs(F.array_join(F.slice(short, start + 1, F.lit(2 * NOTICE_LINES)), " ")), vocabulary)
        return F.exists(F.array(pairs), lambda known: F.exists(literal, lambda t: F.size(F.array_intersect(known, t)) >= min_similarity * F.size(t)))

    def joined(start: Column) -> Column:
        many = F.sequence(F.lit(2), F.lit(NOTICE_LINES))
        return F.transform(many, lambda n: F.struct(start.alias("start"), n.alias("lines"), F.array_join(F.slice(short, start + 1, n), " ").alias("text")))

    near = F.filter(F.sequence(F.lit(0), F.size(lines) - 1, F.lit(NOTICE_LINES)), near_notice)
    starts = F.flatten(F.transform(near, lambda s: F.sequence(s, F.least(s + NOTICE_LINES, F.size(lines)) - 1)))
    return F.when(F.size(lines) > 1, F.flatten(F.transform(starts, joined)))


def candidates(docs: DataFrame, min_similarity: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each line that isn't empty, and lines joined where a notice may be wrapped; ``paragraph`` holds the first line and their number."""
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).withColumn("all", F.split("text", "\n"))
    single = F.transform("all", lambda x, i: F.struct(i.alias("start"), F.lit(1).alias("lines"), x.alias("text")))
    none = F.array().cast("array<struct<start:int,lines:int,text:string>>")
    each = rows.select("row", "doc_id", F.explode(F.concat(single, F.coalesce(_wrapped(F.col("all"), min_similarity), none))).alias("part"))
    return each.select("row", "doc_id", F.struct("part.start", "part.lines").alias("paragraph"), "part.text").where("text != ''")


def _apart(found: DataFrame) -> DataFrame:
    """Of overlapping finds of one family, the single line or else the most similar and shortest."""
    order = F.struct((F.col("paragraph.lines") > 1).alias("wrapped"), (-F.col("similarity")).alias("unlike"), "paragraph.lines", "paragraph.start", "probability")
    parts = found.groupBy("row", "doc_id", "family").agg(F.array_sort(F.collect_list(order)).alias("parts"))

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["start"] + b["lines"]) & (b["start"] < a["start"] + a["lines"])

    def add(kept: Column, x: Column) -> Column:
        return F.when(F.exists(kept, lambda k: overlap(k, x)), kept).otherwise(F.concat(kept, F.array(x)))

    kept = F.aggregate("parts", F.slice("parts", 1, 0), add)
    return parts.select("doc_id", "family", F.explode(kept).alias("part")).select("doc_id", F.col("part.start").alias("paragraph"), "family", "part.probability", (-F.col("part.unlike")).alias("similarity"))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from a JSON literal."""
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")).alias("r")).select("r.*")


def notices(spark: SparkSession) -> DataFrame:
    """``notice``, ``family`` and the distinct word ``pairs`` of each known notice."""
    rows = [{"family": family, "text": text} for family, texts in NOTICES.items() for text in texts]
    numbered = _table(spark, [{"notice": i, **row} for i, row in enumerate(rows)], "notice:int,family:string,text:string")
    return numbered.select("notice", "family", "text", F.array_distinct(word_pairs(F.col("text"))).alias("pairs"))


def ordinary_text(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """How many paragraphs (``n``) of each ``half`` hold the same known word ``pairs``, without those that hold a known notice's first words."""
    openings = "|".join(f"\\Q{text[:20]}\\E" for family in NOTICES.values() for text in family)
    known = F.array_sort(F.array_intersect(word_pairs(F.col("text")), F.array(*map(F.lit, vocabulary))))
    each = paragraphs(docs).select("text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"), F.explode(F.array(known)).alias("pairs"))  # exploded, so as to be worked out once
    return each.where((F.size("pairs") == 0) | ~F.col("text").rlike(openings)).groupBy("half", "pairs").agg(F.count("*").alias("n"))


def examples(ordinary: DataFrame, weight: float) -> DataFrame:
    """Labelled word pairs: ``VARIANTS`` versions of each notice with words left out, and ordinary text as ``unknown``, each paragraph of the given weight."""
    spark = ordinary.sparkSession
    variant = notices(spark).select("family", "text", F.explode(F.sequence(F.lit(1), F.lit(VARIANTS))).alias("variant"))
    kept = F.filter(F.split("text", " "), lambda w, i: (F.col("variant") == 1) | (F.pmod(F.xxhash64("variant", i, w), F.lit(8)) > 0))
    known = variant.select("family", word_pairs(F.array_join(kept, " ")).alias("pairs"), F.lit(1.0).alias("weight"))
    confusable = _table(spark, [{"text": t} for t in CONFUSABLE for _ in range(VARIANTS)], "text:string")
    other = confusable.select(word_pairs(F.col("text")).alias("pairs"), F.lit(1.0).alias("weight"))
    other = other.unionByName(ordinary.select("pairs", (F.col("n") * weight).alias("weight")))
    return known.unionByName(other.select(F.lit(UNKNOWN).alias("family"), "pairs", "weight"))


def learn(docs: DataFrame) -> DataFrame:
    """The model as a table: for each word ``pair`` its ``weights`` by family, relative to ``unknown``.

    Ordinary text is that of all documents, but for paragraphs that hold a known notice's first words. Half of its
    paragraphs train the model. On the other half, the weight of ``unknown`` is raised until at
    most ``FALSE_ALARMS`` of the paragraphs are taken for a notice. The row with a null pair holds the constants.
    """
    spark = docs.sparkSession
    vocabulary = sorted(r.pair for r in notices(spark).select(F.explode("pairs").alias("pair")).distinct().collect())
    ordinary = stored(ordinary_text(docs, vocabulary), "ordinary-text")
    count = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
    count.setBinary(True)
    families = [*NOTICES, UNKNOWN]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    weight = min(1.0, ORDINARY_WEIGHT / max(1, docs.count()))
    rows = count.transform(examples(ordinary.where("half = 0"), weight)).select(label.cast("double").alias("label"), "features", "weight")
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.001, maxIter=40).fit(rows)
    weights, constants = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    relative = (weights - weights[-1]).round(5).tolist()
    table = [{"pair": pair, "weights": [row[i] for row in relative[:-1]]} for i, pair in enumerate(vocabulary)]
    constant = [{"pair": None, "weights": (constants - constants[-1]).round(5).tolist()[:-1]}]
    schema = "pair:string,weights:array<double>"
    other = ordinary.where("half = 1")
    total = other.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    raised = _scored(other.select(F.monotonically_increasing_id().alias("row"), F.lit(0).alias("doc_id"), F.col("n").alias("paragraph"), "pairs"), _table(spark, table + constant, schema))
    above, margin = 0, 0.0
    for r in raised.select("paragraph", F.array_max("scores").alias("best")).orderBy(F.desc("best")).limit(1 + int(FALSE_ALARMS * total)).collect():
        above += r.paragraph
        if above > FALSE_ALARMS * total:
            margin = max(0.0, r.best)
            break
    constant[0]["weights"] = [x - margin for x in constant[0]["weights"]]
    return _table(spark, table + constant, schema)


def scored(lines: DataFrame, model: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``paragraph``, the known word ``pairs`` in it and ``scores`` by family, relative to ``unknown``.

    Only paragraphs with a pair that the model knows are returned; all others are ``unknown``.
    """
    return _scored(lines.select("row", "doc_id", "paragraph", F.array_distinct(word_pairs(F.col("text"))).alias("pairs")), model)


def _scored(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Like ``scored``, for lines given by their distinct word ``pairs``."""
    constants = model.where("pair is null").select("weights").scalar()
    pair = lines.select("row", "doc_id", "paragraph", F.explode("pairs").alias("pair"))
    known = pair.join(F.broadcast(model.where("pair is not null")), "pair")
    sums = [F.sum(F.col("weights")[i]).alias(f"score_{i}") for i in range(len(NOTICES))]
    found = known.groupBy("row", "doc_id", "paragraph").agg(F.collect_set("pair").alias("pairs"), *sums)
    scores = F.array(*[F.col(f"score_{i}") + constants[i] for i in range(len(NOTICES))])
    return found.select("row", "doc_id", "paragraph", "pairs", scores.alias("scores"))


def license_paragraphs(docs: DataFrame, model: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``paragraph``, ``family``, ``probability`` and ``similarity`` of each paragraph that is a licence notice.

    A paragraph must be likelier in a family than ``unknown``, and must hold at least ``min_similarity`` of the word pairs of
    one of that family's notices. A paragraph is a line, or up to ``NOTICE_LINES`` lines over which a notice is wrapped, placed
    by the first. Null and empty texts have no paragraphs.
    """
    found = scored(candidates(docs, min_similarity, id_col, text_col), model).where(F.array_max("scores") > 0)
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    shares = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    total = F.aggregate(shares, F.exp(-F.array_max("scores")), lambda a, b: a + b)
    named = found.select("row", "doc_id", "paragraph", "pairs", F.element_at(F.array(*map(F.lit, NOTICES)), best).alias("family"), (1 / total).alias("probability"))
    templates = notices(docs.sparkSession).select("family", F.col("pairs").alias("template"))
    alike = F.size(F.array_intersect("pairs", "template")) / F.size("template")
    confirmed = named.join(F.broadcast(templates), "family").groupBy("row", "doc_id", "paragraph", "family", "probability").agg(F.max(alike).alias("similarity"))
    return _apart(confirmed.where(F.col("similarity") >= min_similarity))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_table(spark, folder, "documents")
    return license_paragraphs(docs, learn(docs))
