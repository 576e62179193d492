"""Licence notices in small documents made up for the tests."""

import random
import textwrap
from dataclasses import replace

import pytest

from marketlens.llm import licenses
from marketlens.llm.license_notices import NOTICES, STANDARD

PROSE = "the by use of work this under can you may project terms any river stone walked evening public source window".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Prose of the notices' common words and others, some with a notice worded unlike the known ones."""
    rng = random.Random(3)
    prose = ["\n".join(" ".join(rng.choices(PROSE, k=rng.randint(5, 25))) for _ in range(3)) for _ in range(80)]
    rows = [(i, text) for i, text in enumerate(prose)]
    rows += [(100, f"{prose[0]}\nThis library is released under the MIT License."),
             (101, "Licensed under the Apache License, Version 2.0\n\n" + prose[1]),
             (102, NOTICES["gpl"][0] + "\n" + NOTICES["mit"][1]), (103, None), (104, ""), (None, NOTICES["cc"][1])]
    return spark.createDataFrame([(*r, "x") for r in [*rows, rows[80], rows[80]]], "doc_id long, text string, family string")


@pytest.fixture(scope="module")
def model(docs):
    return licenses.fit_licenses(docs)


def test_notices_are_found_and_prose_is_left_alone(docs, model):
    got = licenses.license_paragraphs(docs, model).collect()
    assert len(got) == docs.count()
    found = {r.doc_id: r.families for r in got if r.families}
    assert found == {100: ["mit"], 101: ["apache"], 102: ["gpl", "mit"], None: ["cc"]}
    assert all(len(r.notices) == 1 for r in got if r.doc_id == 100)


def test_notices_amid_other_words_keep_their_family(spark, model):
    apache = ("Copyright 2021 the authors of the river atlas. Licensed under the Apache License, Version 2.0; you may not use these maps except in "
              "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
              "applicable law or agreed to in writing, maps distributed under the License are distributed on an AS IS BASIS, WITHOUT WARRANTIES OR "
              "CONDITIONS OF ANY KIND, either express or implied. See the License for the language governing permissions and limitations.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this font and associated files, to deal in the font "
           "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the font, and to permit persons to whom the font is furnished to do so, subject to the conditions below.")
    end = "Our small parser reads tide tables from every harbour and draws one chart for each month. This parser is released under the MIT License."
    table = spark.createDataFrame([(1, apache), (2, mit), (3, end)], "doc_id long, text string")
    assert {r.doc_id: r.families for r in licenses.license_paragraphs(table, model).collect()} == {1: ["apache"], 2: ["mit"], 3: ["mit"]}


def found(spark, model, texts):
    table = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    return {r.doc_id: [n.family for n in r.notices] for r in licenses.license_paragraphs(table, model).collect()}


def test_wrapped_notices_are_found_once(spark, model):
    """As they stand at the top of source files: lines of 72 characters, blank lines between paragraphs."""
    def wrapped(paragraphs, mark=""):
        lines = "\n\n".join(textwrap.fill(p, 72) for p in paragraphs).split("\n")
        return "\n".join(mark + line for line in lines)

    whole = {f: wrapped([NOTICES[f][0], *STANDARD[f]], "# ") for f in ("agpl", "gpl", "lgpl")}
    whole |= {"mit": "MIT License\n\nCopyright (c) 2020 The Owners\n\n" + wrapped(STANDARD["mit"]), "apache": wrapped(STANDARD["apache"][:1], " * "),
              "bsd": "Copyright 2020 The Owners. All rights reserved.\n\n" + wrapped(STANDARD["bsd"])}
    assert found(spark, model, whole) == {f: [f] for f in whole}


def test_other_licences_are_unknown_and_prose_is_none(spark, model):
    texts = {
        "eclipse": "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License v1.0 which accompanies this distribution.",
        "isc": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted.",
        "public": "To the extent possible under law, the writer has dedicated all rights to\nthis file to the public domain worldwide.",
    }
    prose = {"boats": "The office keeps a list of boats.\nIts keeper walks along the river every evening.", "window": "She opened the window to see the stars."}
    assert found(spark, model, texts | prose) == {k: ["unknown"] for k in texts} | {k: [] for k in prose}


def test_paragraphs_without_telling_words_are_plain_to_the_model(docs, model):
    """The pattern settles a paragraph only where the full model would call it plain too."""
    known = sorted({w for term in model.vocabulary.vocabulary for w in term.split(" ")})
    whole = replace(model, telling_words=known)
    assert (sorted(map(str, licenses.license_paragraphs(docs, whole).collect()))
            == sorted(map(str, licenses.license_paragraphs(docs, model).collect())))


def test_empty_table(docs, model):
    assert licenses.license_paragraphs(docs.where("false"), model).count() == 0
    assert licenses.license_paragraphs(docs.where("doc_id = 102"), licenses.fit_licenses(docs.where("false"))).count() == 1
