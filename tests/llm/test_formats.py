"""Archives, licences, transcripts and languages."""

from __future__ import annotations

import gzip
import os

from plateful.llm.language_id import VOCABULARY_FILE, identify_languages
from plateful.llm.licenses import scan_licenses
from plateful.llm.transcripts import _lines, _turns, format_transcripts
from plateful.llm.warc import _record, read_archives, salvage, write_archives


def test_archives_round_trip(spark, scratch):
    same = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x y", same, 0), (2, None, same, 0), (3, "u", None, 0), (4, "u", "short", 0), (5, "u", "short", 0), (None, "u", same, 0)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, size int"), f"{scratch}/warc")
    found = {r["record_id"].removeprefix("urn:x-page:"): r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(rows)
    assert all(r["gap_reason"] is None for r in found.values())
    assert (found["1"]["record_type"], found["1"]["refers_to"]) == ("revisit", "urn:x-page:2")
    assert found["1"]["payload_bytes"] == found["2"]["payload_bytes"] == len(same.encode())
    assert found["1"]["payload_digest"] == found["2"]["payload_digest"]
    assert bytes(found["2"]["payload"]).decode() == same
    assert found["4"]["record_type"] == found["5"]["record_type"] == "response"


def test_salvage_goes_on_after_damage():
    sha1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    records = [_record(i, "http://a.example/", b"text %d" % i, 6, sha1, None, "2020-01-01T00:00:00Z") for i in range(5)]
    damaged = bytearray(records[1])
    damaged[len(damaged) // 2] ^= 0xFF  # damage made for the test
    plain = gzip.decompress(records[3])
    content = records[0] + bytes(damaged) + records[2] + plain[:-20] + plain + records[4][:-9]
    found = list(salvage(content))
    names = [f["warc-record-id"][-2] for f in found if "reason" not in f]
    gaps = [f for f in found if "reason" in f]
    assert names == ["0", "2", "3"]
    assert gaps[0]["start"] == len(records[0]) and gaps[0]["stop"] == len(records[0]) + len(damaged)
    assert gaps[-1]["stop"] == len(content) and len(gaps) == 3
    assert list(salvage(b"")) == []


def test_salvage_inside_a_gzip_member():
    """An archive packed as one member with one bad record loses only that record."""
    sha1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    plain = [gzip.decompress(_record(i, None, b"text %d" % i, 6, sha1, None, "2020-01-01T00:00:00Z")) for i in range(4)]
    plain[1] = plain[1].replace(b"text 1", b"test 1")  # damage made for the test
    content = gzip.compress(b"".join(plain))
    found = list(salvage(content + gzip.compress(plain[0])))
    assert [f["warc-record-id"][-2] for f in found if "reason" not in f] == ["0", "2", "3", "0"]
    (gap,) = [f for f in found if "reason" in f]
    assert (gap["start"], gap["stop"]) == (0, len(content)) and "digest" in gap["reason"]
    assert f"bytes {len(plain[0])} to {len(plain[0] + plain[1])}" in gap["reason"]


def test_archives_of_many_copies_and_of_none(spark, scratch):
    page = "x" * 2000
    rows = [(i, "u", page if i % 3 else f"{i} {page}") for i in range(300)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/many", records_per_archive=50)
    found = read_archives(spark, f"{scratch}/many").groupBy("record_type", "refers_to").count().collect()
    assert {(r["record_type"], r["refers_to"]): r["count"] for r in found} == {("response", None): 101, ("revisit", "urn:x-page:299"): 199}
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_licenses_are_matched_and_inherited(spark):
    mit = "Released under the MIT License."
    files = [
        ("a/LICENSE", mit), ("a/b/c/one.py", "code\n"), ("a/b/two.py", f"# Licensed under the Apache License, Version 2.0.\n{'x ' * 50}"),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("d/three.py", None), ("a/four.py", ""), (None, mit),
    ]
    found = {r["path"]: r for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {k: r["license"] for k, r in found.items()} == {
        "a/LICENSE": "MIT", "a/b/c/one.py": "GPL-3.0", "a/b/two.py": "Apache-2.0", "a/b/COPYING": "GPL-3.0", "d/three.py": None, "a/four.py": "MIT", None: None,
    }
    assert (found["a/b/c/one.py"]["found_in"], found["a/b/c/one.py"]["directory"]) == ("directory", "a/b")


def test_wrapped_notices_are_found(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
    mit = """MIT License

Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    code = "import os\n\nprint(os.name)\n" * 20
    narrow = "/*\n * " + "\n * ".join(mit.split()) + "\n */\n"
    files = [("a/one.py", f"# one.py\n#\n{gpl}\n{code}"), ("b/LICENSE", mit), ("b/src/two.py", code), ("c/three.c", narrow + code), ("c/four.c", "free software\nwithout\nrestriction")]
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/one.py": "GPL-3.0", "b/LICENSE": "MIT", "b/src/two.py": "MIT", "c/three.c": "MIT", "c/four.c": None}


def test_licences_are_told_from_their_siblings(spark):
    gnu = """# This {work} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {name}
# as published by the Free Software Foundation; either version {number}
# of the License, or (at your option) any later version.
"""
    notices = {
        "GPL-2.0": gnu.format(work="program", name="General Public License", number=2),
        "GPL-3.0": gnu.format(work="program", name="General Public License", number=3),
        "LGPL-2.1": gnu.format(work="library", name="Lesser General Public License", number=2.1),
        "AGPL-3.0": gnu.format(work="program", name="Affero General Public License", number=3),
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        None: "This work is licensed under the GNU General Public License, version 1.",
    }
    files = [(f"{name}/file", text) for name, text in notices.items()] * 2  # repeated paths have one result
    found = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == len(files)
    assert {(r["path"], r["license"]) for r in found} == {(f"{name}/file", name) for name in notices}
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_transcripts_in_several_styles(spark):
    # Dialogue made up for the test.
    texts = ["User: Hello\nthere\n\nAssistant: Hi.\n\nUser: Bye", "Q: What is it?\n\nA: A <|im_end|> test.", "Maria: Hi\n\nTom: Hello\n\nMaria: Bye", None, " "]
    rows = format_transcripts(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "conv_id long, text string")).orderBy("conv_id").collect()
    roles = [[t["role"] for t in r["turns"]] for r in rows]
    assert roles == [["user", "assistant", "user"], ["user", "assistant"], ["user", "assistant", "user"], [], []]
    assert rows[0]["turns"][0]["text"] == "Hello\nthere"
    assert rows[1]["chat"].count("<|im_end|>") == 2 and rows[3]["chat"] == ""


def test_turns_keep_their_text(spark):
    # Dialogue made up for the test.
    answer = "Here is the answer: 42\nif x:\n    y()\nelse:\n    z()\n\n\nIngredients: flour"
    recipe = "Ingredients: flour"
    texts = [f"User: Tell me\n\nAssistant: {answer}", f"How do I bake bread?\n\n{recipe}", recipe, "### Human\n\nNote: hi\n\n### Assistant\nHello"]
    # Enough plain dialogue that the model learns markers as usual.
    texts += ["User: Hello\nthere\n\nAssistant: Hi.\n\nUser: Bye"] * 20
    rows = format_transcripts(spark.createDataFrame(list(enumerate(texts)), "conv_id long, text string")).orderBy("conv_id").collect()
    said = ["\n".join(t["text"] for t in r["turns"]) for r in rows]
    assert all(line in said[0].split("\n") for line in answer.split("\n"))
    assert rows[0]["turns"][1]["text"].startswith("Here is the answer: 42\nif x:\n    y()\nelse:\n    z()")
    assert said[1].endswith(recipe) and said[2] == recipe
    assert said[3] == "Note: hi\nHello"


def test_blank_lines_inside_a_turn_stay():
    # Dialogue made up for the test.
    lines = _lines("User: One\n\n\nTwo\n\nAssistant: Three")
    assert _turns(lines, [2, 3, 4]) == [{"role": "user", "text": "One\n\n\nTwo"}, {"role": "assistant", "text": "Three"}]


def test_languages(spark):
    # Sentences made up for the test.
    english = "the weather was nice and the people were walking with their dogs through the park"
    german = "das wetter war schön und die leute gingen mit ihren hunden durch den park"
    training = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate([(english, "en"), (german, "de")] * 10)], "doc_id long, text string, lang string")
    rows = [(1, "The people and the dogs"), (2, "die hunde und das wetter"), (3, None), (4, "123 !"), (5, ""), (6, "the" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = identify_languages(docs, training, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)
