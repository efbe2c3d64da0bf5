"""Licence findings against a plain search, and examples of the rules.  All texts are made up."""

import random
import re

import pytest

from salesframe.llm import license_rules

EXAMPLES = {
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "either the GNU GPL-2.0-or-later or MIT License": {"gpl-2.0-or-later", "mit"},
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version": {"gpl-2.0-or-later"},
    "GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "Licensed under CC BY-NC 4.0": {"cc-by-nc-4.0"},
    "Creative Commons Attribution-ShareAlike 3.0": {"cc-by-sa-3.0"},
    "Licensed under the Apache License, Version 2.0 (the \"License\")": {"apache-2.0"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "GPLv3 and LGPLv2.1": {"gpl-3.0", "lgpl-2.1"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": {"mit"},
    "an apache helicopter has no license, by permit": set(),
    "submit licenses": set(),
    "All rights reserved.": {"all-rights-reserved"},
}


def test_examples(spark):
    docs = spark.createDataFrame(list(enumerate(EXAMPLES)), "doc_id long, text string")
    got = {r.doc_id: {f.label for f in r.findings} for r in license_rules.licenses(docs).collect()}
    assert got == dict(enumerate(EXAMPLES.values()))


def test_plain_names_match_a_word_search(spark):
    draw = random.Random(9)
    parts = ["GNU", "General", "public", "license", "apache", "CC", "BY", "cc-by", "mit", "MIT license", "é", "\n", "gnu general public license", "Apache\tLicense", "x1"]
    texts = [draw.choice([" ", "-", " / "]).join(draw.choices(parts, k=draw.randrange(40))) for _ in range(200)] + [None, "", "mit license " * 3000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "MIT License", "x")] * 2
    got = license_rules.licenses(spark.createDataFrame(rows, "doc_id long, text string, names string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "MIT License" if r.doc_id is None else texts[r.doc_id] or ""
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.encode().lower().decode())
        want = []
        for phrase, label in license_rules.NAMES.items():
            n = len(phrase.split())
            want += [(i, i + n, label) for i in range(len(words)) if words[i : i + n] == phrase.split()]
        assert r.n_words == len(words) and [tuple(p) for p in r.names] == sorted(want)
        assert (r.score > 0) == bool(r.names or r.findings) and r.score < 1
        ends = [0, *(f.end for f in r.findings)]
        assert all(f.start >= end for f, end in zip(r.findings, ends, strict=False))


@pytest.mark.parametrize(
    ("found", "kept"),
    [
        ([(0, 4, 9), (1, 3, 0)], [(0, 4, 9)]),
        ([(0, 4, 2), (0, 4, 1)], [(0, 4, 1)]),
        ([(0, 4, 2), (3, 6, 1), (5, 9, 3)], [(3, 6, 1)]),
        ([(0, 2, 5), (2, 4, 5)], [(0, 2, 5), (2, 4, 5)]),
    ],
)
def test_overlaps(found, kept):
    assert license_rules.resolved(found) == kept


def test_every_rule_can_be_reached():
    compiled, called = license_rules._compiled(tuple(license_rules.NAMES.items()))
    assert len(compiled) > 200 and {i for rules in called.values() for i in rules} == set(range(len(compiled)))


def test_empty_table(spark):
    assert license_rules.licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
