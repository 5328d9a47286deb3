"""Licence scans of source trees: notices in files, then inheritance by directory.

Each line of a file, and the whole text of a licence file, is a passage.  So is each
run of words, across line breaks, that a notice of a template's length would fill:
where a file has one of the template's weightier terms, the run is laid so that the
term stands where the template has it.  A passage's sparse TF-IDF vector is compared
with those of licence templates by cosine.
Files without a notice of their own inherit the licence of the nearest directory
above them that has a licence file.

A passage can only reach the least cosine if it has one of a template's weightier
terms, so other lines are left out before their terms are counted.  Templates are
a parameter and small; all work on files is in DataFrame operations.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_COSINE = 0.75
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_EVERYDAY = frozenset("a an and any are be by for in is it of or that the this to under use with you".split())

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published"
    " by the Free Software Foundation, either version {number} of the License, or (at your option) any later version."
)
_GNU_NAMES = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
_CC_PARTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}

#: Usual notices, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *(
        (f"{short}-{version}", text.format(name=_GNU_NAMES[short], number=number))
        for short, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
        for number in sorted({version, version.removesuffix(".0")})
        for text in ("This work is licensed under the GNU {name}, version {number}.", _GNU)
    ),
    *(
        (f"CC-{kind}-4.0", text)
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for text in (
            f"This work is licensed under a Creative Commons {'-'.join(_CC_PARTS[part] for part in kind.split('-'))} 4.0 International License.",
            f"Licensed under CC {kind} 4.0.",
        )
    ),
)


def _template_weights(templates: Sequence[tuple[str, str]]) -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """Unit TF-IDF weights (licence, template, term, weight); every term's IDF; and that of other terms."""
    counts = [Counter(re.findall(_TERM, text.lower())) for _, text in templates]
    spread = Counter(term for c in counts for term in c)
    idf = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in spread.items()}
    rows = []
    for i, ((name, _), count) in enumerate(zip(templates, counts)):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in count.items()))
        rows += [(name, i, term, n * idf[term] / norm) for term, n in count.items()]
    return rows, idf, math.log(1 + len(templates)) + 1


def _needed_terms(weights: list[tuple[str, int, str, float]], min_cosine: float) -> list[str]:
    """Terms of which a passage must have one: for each template enough of them that
    the others could not reach the least cosine alone.  Long and heavy terms come
    first and everyday words last, as the needed terms should be rare elsewhere."""
    needed: set[str] = set()
    for template in {row[1] for row in weights}:
        left = 1.0 - sum(w**2 for _, i, term, w in weights if i == template and term in needed)
        for _, _, term, weight in sorted((r for r in weights if r[1] == template), key=lambda r: (r[2] in _EVERYDAY, -r[3] * len(r[2]), r[2])):
            if left < min_cosine**2 - 1e-9:
                break
            if term in needed:
                continue
            needed.add(term)
            left -= weight**2
    return sorted(needed)


def _anchors(templates: Sequence[tuple[str, str]], weights: list[tuple[str, int, str, float]], min_cosine: float) -> dict[str, list[dict]]:
    """For each needed term of a template, its places there: the number of terms before it,
    the template's length and terms, and how many of these a notice has at least."""
    anchors: dict[str, list[dict]] = {}
    for i, (_, text) in enumerate(templates):
        terms, own = re.findall(_TERM, text.lower()), [row for row in weights if row[1] == i]
        needed, least, reached = _needed_terms(own, min_cosine), 0, 0.0
        for share in sorted((row[3] for row in own), reverse=True):
            if reached >= min_cosine**2 - 1e-9:
                break
            least, reached = least + 1, reached + share**2
        for before, term in enumerate(terms):
            if term in needed:
                anchors.setdefault(term, []).append({"before": before, "length": len(terms), "terms": sorted(set(terms)), "least": least})
    return anchors


def _runs(text: Column, anchors: dict[str, list[dict]]) -> Column:
    """The runs of words in the text that may be notices, each joined by spaces."""
    places = F.from_json(F.lit(json.dumps(anchors)), "map<string,array<struct<before:int,length:int,terms:array<string>,least:int>>>")

    def around(terms: Column) -> Column:
        found = F.filter(F.transform(terms, lambda term, at: F.struct(term.alias("term"), at.alias("at"))), lambda x: x["term"].isin(*anchors))
        run = lambda at, place: F.struct(F.slice(terms, F.greatest(at - place["before"], F.lit(0)) + 1, place["length"]).alias("run"), place.alias("place"))
        runs = F.flatten(F.transform(found, lambda x: F.transform(F.element_at(places, x["term"]), lambda place: run(x["at"], place))))
        able = F.filter(runs, lambda x: F.size(F.array_intersect(x["run"], x["place"]["terms"])) >= x["place"]["least"])
        return F.transform(able, lambda x: F.array_join(x["run"], " "))

    # As the only item of an array, the terms are extracted once for all uses.
    return F.flatten(F.transform(F.array(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))), around))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from a JSON literal, whose plan doesn't grow with its rows."""
    names = [part.split()[0] for part in schema.split(", ")]
    content = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(content), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def match_notices(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The best matching licence of each file with a notice: ``path``, ``license`` and ``cosine``."""
    weights, idf, other = _template_weights(templates)
    terms = _needed_terms(weights, min_cosine)
    # One branch for each first letter, so that most words fail at once.
    branches = (f"{first}(?:{'|'.join(re.escape(t[1:]) for t in terms if t[0] == first)})" for first in sorted({t[0] for t in terms}))
    needed = rf"(?i)\b(?:{'|'.join(branches)})\b"
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(needed))
    passages = (
        files.where(F.col("path").isNotNull() & F.col("text").rlike(needed))
        .select("path", F.explode(F.array_distinct(F.concat(lines, whole, _runs(F.col("text"), _anchors(templates, weights, min_cosine))))).alias("passage"))
        .distinct()
    )
    terms = (
        passages.select("path", F.xxhash64("passage").alias("passage"), F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(_TERM), F.lit(0))).alias("term"))
        .groupBy("path", "passage", "term").agg(F.count("*").alias("n"))
    )
    known = _table(terms.sparkSession, [(t, v) for t, v in idf.items()], "term string, idf double")
    weighed = terms.join(known, "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(other)))
    vectors = weighed.groupBy("path", "passage").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
        F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", "weight"))).alias("terms"),
    )
    # Versions differ by little else than their number, so a notice must have those of the template.
    numbers = Counter(template for _, template, term, _ in weights if re.search("[0-9]", term))
    rows = [(*row, bool(re.search("[0-9]", row[2])), numbers[row[1]]) for row in weights]
    table = _table(terms.sparkSession, rows, "license string, template int, term string, share double, number boolean, numbers int")
    cosines = (
        vectors.select("path", "passage", "norm", F.inline("terms")).join(table, "term")
        .groupBy("path", "passage", "license", "template", "numbers")
        .agg((F.sum(F.col("weight") * F.col("share")) / F.first("norm")).alias("cosine"), F.count_if("number").alias("found"))
        .where((F.col("cosine") >= min_cosine - 1e-9) & (F.col("found") == F.col("numbers")))
    )
    # The highest cosine wins; of equal ones, the first licence by name.
    best = F.min(F.struct((-F.round("cosine", 9)).alias("c"), "license")).alias("best")
    return cosines.groupBy("path").agg(best).select("path", "best.license", (-F.col("best.c")).alias("cosine"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of each file of ``files`` (``path``, ``text``).

    Returns ``path``, ``license`` (null if none is found), ``cosine`` of the notice it comes
    from, ``found_in`` (``file``, ``directory`` or null) and ``directory``, where an inherited
    licence was declared ("" is the root).

    Null and empty texts have no notice and may inherit.  A null path has neither.
    Rows that repeat a path are all returned, with one result for them together.
    Of several licence files in a directory the best match counts, then the first
    licence by name.  Other columns are ignored.
    """
    files = files.select(F.col("path").cast("string"), F.col("text").cast("string"))
    own = match_notices(files, templates, min_cosine).persist()
    declared = (
        own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best"))
    )
    paths = files.select("path").persist()
    # A directory's ancestors, itself and the root included, are looked up once for all its files.
    directories = paths.where("path is not null").select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    depth = F.when(F.col("directory") == "", F.lit(0)).otherwise(F.size(parts))
    ancestors = directories.select("directory", F.explode(F.sequence(F.lit(0), depth)).alias("depth")).select(
        "directory", "depth", F.array_join(F.slice(parts, 1, F.col("depth")), "/").alias("above")
    )
    inherited = ancestors.join(declared, "above").groupBy("directory").agg(F.max_by(F.struct("above", "best"), "depth").alias("from"))
    inherited = inherited.select(F.col("directory").alias("in"), F.col("from.above").alias("above"), F.col("from.best").alias("best"))
    found = paths.join(own, "path", "left").join(inherited, _directory(F.col("path")) == F.col("in"), "left")
    by_file = F.col("license").isNotNull()
    return found.select(
        "path", F.coalesce("license", "best.license").alias("license"), F.coalesce("cosine", -F.col("best.c")).alias("cosine"),
        F.when(by_file, "file").when(F.col("best").isNotNull(), "directory").alias("found_in"),
        F.when(~by_file, F.col("above")).alias("directory"),
    )
