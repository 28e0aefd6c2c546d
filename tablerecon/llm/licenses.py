"""Find the licence of every file: its own notice, or that of the nearest directory above.

Licence files, and the comment block that other files begin with, are compared
as wholes with the full texts of known licences, by the cosine of TF-IDF vectors
over runs of three words. Runs that many licences share weigh little; how many do is
counted over the known texts, so a text scores the same in every corpus. Where that finds nothing, sentences that speak of a
licence are compared with the notices of known licences by the cosine of TF-IDF
vectors; how common a term is comes from all such sentences of the corpus.
Sentences may be wrapped over lines, with or without comment marks, and a line is
looked at alone too. A file takes its best match. A directory takes
that of its licence files (LICENSE, COPYING and the like), and files without a
notice of their own inherit from the nearest directory above that has one.

Null texts have no notice. Null paths lie in no directory. Rows with
the same id share their best notice. The licence is null where nothing is found.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (licence, notice): wordings by which files name the common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
]
#: (licence, name, short name, version) of the GNU licences, whose notices differ in nothing else.
GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "AGPL", "3"),
    ("GPL-2.0", "GNU General Public License", "GPL", "2"),
    ("GPL-3.0", "GNU General Public License", "GPL", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "LGPL", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "LGPL", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "LGPL", "3"),
]
for _license, _name, _short, _version in GNU:
    NOTICES += [
        (_license, f"This work is licensed under the {_name}, version {_version}."),
        (_license, f"Licensed under the {_short} version {_version}."),
        (_license, f"Licensed under the {_short}v{_version}."),
        (_license, f"{_name}, version {_version}"),
        (
            _license,
            f"This program is free software; you can redistribute it and/or modify it under the terms of the {_name} as published "
            f"by the Free Software Foundation; either version {_version} of the License, or (at your option) any later version.",
        ),
    ]
#: One of these stands in every notice.
SPEAKS = r"(?i)licen[sc]|redistribut|permission|public domain"
#: Where sentences end: cell borders, and full stops and colons before white space, if no number follows (v. 2.0).
STOPS = r"\||(?<=[.:])\s(?![^\p{L}\p{N}]*\p{N})"
#: They also end at lines without a word, or at every line break.
PARAGRAPHS, LINES = r"\n[^\p{L}\p{N}\n]*(?=\n)|" + STOPS, r"\n|" + STOPS
#: Comments that a file begins with.
HEADER = r'^(?:\s*(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"{3}[\s\S]*?"{3}|(?://|--|[#;%*]|dnl\b|REM\b)[^\n]*))++'
#: Cosine from which on a sentence is taken for a notice.
ALIKE = 0.6
#: Cosine from which on a whole text is taken for that of a licence.
SAME = 0.8
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|copyright)([.-].*)?$"


def _terms(text: Column | str) -> Column:
    """Words and numbers in lower case; versions read the same as v2, v. 2.0 and 2."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"v\.?\s*(?=[0-9])", " "), r"(?<=[0-9])\.0(?!\.?[0-9])", "")
    return F.regexp_extract_all(plain, F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _unit(weighed: DataFrame) -> DataFrame:
    """Vectors (key, term, weight), each brought to length 1."""
    length = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighed.join(length, "key").select("key", "term", (F.col("weight") / F.col("length")).alias("weight"))


def _vectors(sentences: DataFrame, rarity: DataFrame) -> DataFrame:
    """(key, term, weight) of sentences (key, sentence), each of length 1."""
    counts = sentences.select("key", F.explode(_terms("sentence")).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))
    return _unit(counts.join(rarity, "term").select("key", "term", (F.col("n") * F.col("rarity")).alias("weight")))


def _runs(texts: DataFrame) -> DataFrame:
    """(key, term, n) of texts (key, text): how often each has each run of three words."""
    words = texts.select("key", _terms("text").alias("words"))
    later = lambda n: F.slice("words", n + 1, 1 << 30)
    runs = words.select("key", F.explode(F.arrays_zip(F.col("words").alias("a"), later(1).alias("b"), later(2).alias("c"))).alias("run"))
    return runs.groupBy("key", F.xxhash64("run").alias("term")).agg(F.count("*").alias("n"))


def _best(vectors: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """(key, license, score) for each of ``vectors`` that is close to one of ``known`` (notice, license, term, other)."""
    close = vectors.join(known, "term").groupBy("key", "notice", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("score"))
    best = close.where(F.col("score") >= least).groupBy("key").agg(F.max(F.struct("score", "license")).alias("best"))
    return best.select("key", "best.license", "best.score")


def full_texts(texts: DataFrame) -> DataFrame:
    """(key, license, score) for each of ``texts`` (key, text) that is the whole text of a licence."""
    folder = package_files("tablerecon.llm") / "license_texts"
    rows = sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))
    known = _runs(texts.sparkSession.createDataFrame(rows, "key string, text string"))
    rarity_of = lambda used: F.log((1 + F.lit(len(rows))) / (1 + used)) + 1
    rarity = F.broadcast(known.groupBy("term").agg(rarity_of(F.count("*")).alias("rarity")))  # only the known texts' runs

    def vectors(runs: DataFrame) -> DataFrame:
        weight = F.col("n") * F.coalesce("rarity", rarity_of(F.lit(0)))
        return _unit(runs.join(rarity, "term", "left").select("key", "term", weight.alias("weight")))

    theirs = vectors(known).select(F.col("key").alias("notice"), F.col("key").alias("license"), "term", F.col("weight").alias("other"))
    return _best(vectors(_runs(texts)), theirs, SAME)


def notices(sentences: DataFrame) -> DataFrame:
    """(sentence, license, score) for each distinct one of ``sentences`` that is a notice."""
    known = sentences.sparkSession.createDataFrame([(k, *x) for k, x in enumerate(NOTICES)], "key long, license string, sentence string")
    distinct = sentences.groupBy("sentence").agg(F.count("*").alias("n")).select(F.col("sentence").alias("key"), "sentence", "n")
    everything = distinct.select("sentence", "n").unionByName(known.select("sentence", F.lit(1).alias("n")))
    used = everything.select(F.explode(F.array_distinct(_terms("sentence"))).alias("term"), "n").groupBy("term").agg(F.sum("n").alias("used"))
    total = everything.agg(F.sum("n").alias("total"))  # one row
    rarity = used.crossJoin(total).select("term", (F.log((1 + F.col("total")) / (1 + F.col("used"))) + 1).alias("rarity"))
    theirs = _vectors(known, rarity).join(known.select("key", "license"), "key").select(F.col("key").alias("notice"), "license", "term", F.col("weight").alias("other"))
    return _best(_vectors(distinct, rarity), theirs, ALIKE).withColumnRenamed("key", "sentence")


def file_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """For every row: ``id_col``, ``path_col``, license, score and found_in (the directory it was inherited from)."""
    folder = F.regexp_replace(path_col, r"/?[^/]*$", "")
    named_so = F.element_at(F.split(path_col, "/"), -1).rlike(LICENCE_FILE)
    sentences_by = lambda ends: F.filter(F.split(F.col(text_col), ends), lambda s: s.rlike(SPEAKS))
    whole = F.when(named_so, F.col(text_col)).otherwise(F.regexp_extract(text_col, HEADER, 0))
    rows = files.select(
        F.col(id_col).alias("id"),
        F.col(path_col).alias("path"),
        folder.alias("folder"),
        F.coalesce(named_so, F.lit(False)).alias("grants"),
        F.when(F.col(text_col).rlike(SPEAKS), F.array_union(sentences_by(PARAGRAPHS), sentences_by(LINES))).alias("sentences"),
        F.when(F.col(text_col).rlike(SPEAKS), whole).alias("whole"),
    )
    sentences = rows.select("id", F.explode("sentences").alias("sentence"))
    matched = sentences.join(notices(sentences.select("sentence")), "sentence")
    wholes = rows.where("whole <> ''").select("id", F.sha2("whole", 256).alias("key"), F.col("whole").alias("text"))
    same = wholes.select("id", "key").join(full_texts(wholes.groupBy("key").agg(F.first("text").alias("text"))), "key")
    matches = lambda rows, whole: rows.select("id", F.struct(F.lit(whole).alias("whole"), "score", "license").alias("own"))
    own = matches(matched, False).unionByName(matches(same, True)).groupBy("id").agg(F.max("own").alias("own"))
    named = rows.where("grants").select("id", "folder")
    granted = named.join(own, "id").groupBy("folder").agg(F.max("own").alias("granted")).withColumnRenamed("folder", "above")

    # Directories, not files, look for the nearest grant above.
    parts = F.split("folder", "/")
    upward = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    folders = rows.select("folder").where("folder is not null").distinct().select("folder", F.explode(upward).alias("up")).select("folder", "up.*")
    inherited = folders.join(granted, "above").groupBy("folder").agg(F.max_by(F.struct("above", "granted"), "depth").alias("from"))
    found = rows.select("id", "path", "folder").join(own, "id", "left").join(inherited, "folder", "left")
    license_ = F.coalesce("own", "from.granted")
    return found.select(
        F.col("id").alias(id_col),
        F.col("path").alias(path_col),
        license_["license"].alias("license"),
        license_["score"].alias("score"),
        F.when(F.col("own").isNull(), F.col("from.above")).alias("found_in"),
    )
