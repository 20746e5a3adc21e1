"""Licence notices planted in made-up texts."""

import pytest
from corpus import ODD_TEXTS, documents, sentence
from pyspark.sql import functions as F

from skyfunnel.llm import licenses


@pytest.fixture(scope="module")
def model(spark):
    return licenses.learn(documents(spark, [sentence(i, 60) + ".\n" + sentence(i + 500, 30) for i in range(60)]))


def test_planted_notices(spark, model):
    planted = {
        "apache": "Licensed under the Apache License, Version 2.0.",
        "mit": "  Released under the MIT license",
        "cc-by-nc": "licensed under CC BY-NC 4.0",
        "gpl": "This work is licensed under the GNU General Public License, version 3. " + sentence(77, 30),
    }
    texts = [f"{sentence(i, 40)}\n{notice}\n{sentence(i + 50, 20)}" for i, notice in enumerate(planted.values())]
    clean = [*ODD_TEXTS, "She renewed the license of the car.", "Under the terms of the treaty, you may use the harbour.", *(sentence(i, 90) for i in range(900, 930))]
    found = licenses.license_paragraphs(documents(spark, texts + clean, clash="family"), model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(i, 1, family) for i, family in enumerate(planted)]
    assert all(0.5 < r.probability <= 1 and r.similarity >= 0.8 for r in found)


def test_two_notices_and_repeated_ids(spark, model):
    text = "\n".join(["Licensed under the Apache License, Version 2.0.", "", "Released under the MIT License."])
    docs = documents(spark, [text])
    found = licenses.license_paragraphs(docs.unionByName(docs), model).collect()
    assert sorted((r.paragraph, r.family) for r in found) == [(0, "apache")] * 2 + [(2, "mit")] * 2
    assert licenses.license_paragraphs(docs.where("false"), model).collect() == []


def test_wrapped_notices(spark, model):
    wrapped = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are\n# met:",
        "gpl": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or",
        "mpl": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this",
    }
    texts = [f"{sentence(i, 9)}\n\n{notice}\n{sentence(i + 50, 9)}" for i, notice in enumerate(wrapped.values())]
    found = licenses.license_paragraphs(documents(spark, texts), model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(i, 2, family) for i, family in enumerate(wrapped)]


def test_relatives_are_told_apart(spark, model):
    """Notices that differ from another family's in a word or two, on one line and wrapped."""
    gnu = "it under the terms of the GNU {} General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or"
    alike = [
        ("lgpl", "This library is free software; you can redistribute it and/or modify\n" + gnu.format("Lesser")),
        ("agpl", "This program is free software: you can redistribute it and/or modify\n" + gnu.format("Affero")),
        ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
        ("gpl", "This work is licensed under the GNU General Public License, version 3."),
        ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
        ("cc-by", "Licensed under CC BY 4.0."),
        ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above"),
        ("isc", "SPDX-License-Identifier: ISC"),
    ]
    texts = [f"{sentence(i, 9)}\n\n{notice}\n{sentence(i + 50, 9)}" for i, (_, notice) in enumerate(alike)]
    found = licenses.license_paragraphs(documents(spark, texts), model).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(i, family) for i, (family, _) in enumerate(alike)]


def test_ordinary_text_of_all_documents_is_learnt(spark):
    """A phrase like a notice that only some documents hold, those whose ids have the largest hashes."""
    phrase = "the record was released under the isc license"
    order = [r.id for r in spark.range(750).orderBy(F.xxhash64("id")).collect()]
    texts = {i: f"{sentence(i, 9)}\n{phrase if place >= 500 else 'nothing'} {i}" for place, i in enumerate(order)}
    learnt = licenses.learn(documents(spark, [texts[i] for i in range(750)]))
    found = licenses.scored(licenses.paragraphs(documents(spark, [phrase])), learnt)
    assert found.where(F.array_max("scores") > 0).count() == 0
