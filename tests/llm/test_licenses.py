"""Licences of files in a small tree, each worked out by hand."""

import re
from collections import Counter
from math import log, sqrt
from pathlib import Path
from textwrap import fill, indent

import pytest

from tablerecon.llm import licenses
from tablerecon.llm.licenses import NOTICES, file_licenses

PROSE = "The quick fox jumps.\nIt reads a book | and sleeps."
FILES = [
    (1, "a/LICENSE", "Released under the MIT License.", ("MIT", None)),
    (2, "a/d/c/one.txt", PROSE, ("MIT", "a")),
    (3, "a/b/COPYING.txt", f"{PROSE}\n{NOTICES[13][1]}", ("GPL-3.0", None)),
    (4, "a/b/c/two.txt", PROSE, ("GPL-3.0", "a/b")),
    (5, "a/b/c/three.txt", f"{PROSE} Licensed under the Apache License, Version 2.0. {PROSE}", ("Apache-2.0", None)),
    (6, "ab/four.txt", "He lost his driving license in the rain that day.", (None, None)),
    (7, "five.txt", None, (None, None)),
    (8, None, "x |\tLicensed under CC BY-NC 4.0.\t| y", ("CC-BY-NC-4.0", None)),
    (9, None, None, (None, None)),
    (10, "a/six.txt", "", ("MIT", "a")),
    (11, "r/license.md", "Licensed under CC BY-SA 4.0.", ("CC-BY-SA-4.0", None)),
    (12, "a/seven.txt", "word " * 100_000, ("MIT", "a")),
]

def test_tree(spark):
    want = {k: found for k, _, _, found in FILES}
    files = spark.createDataFrame([(k, p, t, "x") for k, p, t, _ in FILES], "doc_id long, path string, text string, license string").repartition(3)
    assert {r["doc_id"]: (r["license"], r["found_in"]) for r in file_licenses(files).collect()} == want


def test_root_grant_repeated_rows_and_empty_table(spark):
    kind = "doc_id long, path string, text string"
    rows = [(1, "LICENSE", "Released under the MIT License.")] * 2 + [(2, "x/y/z", None)] * 3
    got = file_licenses(spark.createDataFrame(rows, kind)).collect()
    assert [(r["license"], r["found_in"]) for r in got if r["doc_id"] == 2] == [("MIT", "")] * 3 and len(got) == 5
    assert file_licenses(spark.createDataFrame([], kind)).count() == 0


GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
APACHE_HEADER = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format("program", "", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser ", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero ", "3")),
    ("Apache-2.0", APACHE_HEADER),
    ("MPL-2.0", MPL_HEADER),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License v2.1."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3.0."),
    ("GPL-2.0", "Licensed under the GPLv2."),
]


def found(spark, files):
    rows = [(k, path, text) for k, (path, text) in enumerate(files)]
    got = file_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string").repartition(3)).collect()
    return [r["license"] for r in sorted(got)]


def test_wrapped_headers(spark):
    """In every comment style, below a copyright line and above code."""
    files, want = [], []
    for license_, header in HEADERS:
        for before, mark, after in (("/*\n", " * ", "\n */"), ("#!/bin/sh\n", "# ", ""), ("", "// ", ""), ("", "", "")):
            lines = indent("Copyright (C) 2020 A. Name\n\n" + fill(header, 66), mark, lambda line: True)
            files.append((f"f{len(files)}/code", f"{before}{lines}{after}\n\nint main;\n"))
            want.append(license_)
    assert found(spark, files) == want


def test_full_texts(spark):
    """As licence files with other line lengths, and as the comment that a file begins with."""
    texts = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    files, want = [], []
    for license_, text in texts.items():
        wrapped = "\n\n".join(fill(p, 100) for p in re.split(r"\n\s*\n", f"Copyright 2020 A. Name\n\n{text}"))
        files += [(f"{license_}/LICENSE", wrapped), (f"{license_}/in/code.c", "int main;"), (f"{license_}-code/a.py", indent(text, "# ", lambda line: True) + "\nimport os\n")]
        want += [license_] * 3
    assert len(texts) > 20 and found(spark, files) == want


def test_scores_of_full_texts(spark):
    """Against TF-IDF cosines in plain Python, for texts that lack parts of a licence or have more than it."""
    known = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}

    def runs(text):
        plain = re.sub(r"(?<=[0-9])\.0(?!\.?[0-9])", "", re.sub(r"v\.?\s*(?=[0-9])", " ", text.lower()))
        words = re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", plain)
        return Counter(zip(words, words[1:] + [None], words[2:] + [None, None]))

    terms = {k: runs(t) for k, t in known.items()}
    used = Counter(t for n in terms.values() for t in n)
    weigh = lambda n: {t: c * (log((1 + len(known)) / (1 + used[t])) + 1) for t, c in n.items()}
    length = lambda v: sqrt(sum(x * x for x in v.values()))
    cosine = lambda a, b: sum(x * b.get(t, 0) for t, x in a.items()) / length(a) / length(b)
    texts = {"part": known["MIT"][: len(known["MIT"]) * 3 // 4], "more": known["ISC"] + " one two three four", "half": known["GPL-2.0"][:4000], "none": "the license of a word", "gnu": known["LGPL-2.1"][500:]}
    want = {}
    for k, t in texts.items():
        score, best = max((cosine(weigh(runs(t)), weigh(n)), name) for name, n in terms.items())
        if score >= licenses.SAME:
            want[k] = (best, pytest.approx(score))
    got = licenses.full_texts(spark.createDataFrame(list(texts.items()), "key string, text string")).collect()
    assert {r["key"]: (r["license"], r["score"]) for r in got} == want and {"part", "gnu"} <= set(want)
