"""Document operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plateful.llm import jaccard_join
from plateful.llm.decontamination import find_benchmark_passages
from plateful.llm.filters import membership_filter
from plateful.llm.jaccard_join import _shared_tokens, _shingle_rows, _with_earlier, near_duplicates
from plateful.llm.line_rules import LineModel, _slope, apply_line_rules, fit_lines
from plateful.llm.lm_scoring import score_texts
from plateful.llm.mixing import mix_sources
from plateful.llm.quality_model import fit_quality, score_quality
from plateful.llm.words import text_groups

SCHEMA = "doc_id long, text string, source string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Invented words, with copies, near copies, and null, empty, blank, short and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(25, 90))) + "." for _ in range(40)]
    for text in texts[:12]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += [text, " ".join(parts), text.upper()]
    texts += [None, None, "", " \t\n", "one", "one", "two words", "x" * 70_000, " ".join(rng.choices(words, k=6000))]
    return [(i, t, f"s{i % 3}" if i % 7 else None, 0.0) for i, t in enumerate(texts)] + [(None, texts[0], "s0", 0.0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows):
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert found[None]["component_id"] is None
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall(_lower(text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    del sets[None]
    part = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    assert {k: found[k]["component_id"] for k in sets} == part
    assert {k: found[k]["n_shingles"] for k in sets} == {k: len(s) for k, s in sets.items()}


def test_long_near_copies_of_different_lengths_link(spark):
    """Invented texts: one longer by a sixth than its copy, and others that only share a passage."""
    first, second, third = ([f"{letter}{i}" for i in range(3000)] for letter in "xyz")
    texts = [first[:1000], first[:1160], first[:1000] + second[:1000], second, third[:200] + second[:900] + third[200:]]
    found = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


@pytest.mark.parametrize("own, linked", [(20, False), (8, True)])
def test_only_shingles_that_can_link_are_shuffled(spark, own, linked):
    """Two invented texts of 100 shingles, of which the first ``own`` differ."""
    shared = [f"s{i}" for i in range(104 - own)]
    texts = [[f"{letter}{i}" for i in range(own)] + shared for letter in "xy"]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    # Shingles that start in the texts' own words are rare; the shared ones come after them.
    hashes = [_shingle_rows(group, 5)[0] for group in text_groups(pa.array([" ".join(t) for t in texts]))]
    levels = np.zeros(1 << 22, np.uint8)
    slots, counts = np.unique(np.concatenate(hashes) & np.uint64(len(levels) - 1), return_counts=True)
    levels[slots.astype(np.int64)] = counts
    share = spark.sparkContext.broadcast
    tokens = _shared_tokens(docs, 5, 75, share(levels), share(membership_filter(docs.select("doc_id"))))
    assert (tokens.count() > 0) == linked
    assert [r["component_id"] for r in near_duplicates(docs).orderBy("doc_id").collect()] == [0, 0 if linked else 1]


def test_many_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Invented copies of one text, each with up to six words changed, so that many pairs of copies do not link."""
    rng = random.Random(3)
    texts = []
    for i in range(300):
        words = [f"w{k}" for k in range(150)]
        for place in rng.sample(range(150), i % 7):
            words[place] = f"changed{i}at{place}"
        texts.append((i, " ".join(words)))
    compared = []
    verified = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    sets = [{tuple(t.split(" ")[k : k + 5]) for k in range(146)} for _, t in texts]
    part = list(range(300))
    for a in range(300):
        for b in range(a):
            if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(part))
    assert sum(compared) < 2 * len(texts)


def test_two_sets_meet_at_one_shared_shingle(spark):
    rows = [(token, node, 100 << 32 | token + node, node) for node in (1, 2) for token in range(node, 30)]
    held = _with_earlier(spark.createDataFrame(rows, "token long, node long, place long, cluster long"))
    assert held.count() == len(rows)
    pairs = held.alias("p").join(held.alias("q"), "token").where("p.node < q.node and not arrays_overlap(p.earlier, q.earlier)")
    assert [r["token"] for r in pairs.select("token").collect()] == [2]


def test_benchmark_passages_match_a_plain_search(spark, docs, rows):
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [(1, " ".join(rows[0][1].split(" ")[2:22])), (2, rows[3][1]), (2, None), (3, "two WORDS"), (None, "one"), (4, ""), (10, "absent words")]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    windows: dict[tuple, set] = {}
    for key, text in items:
        words = pattern.findall(_lower(text or "")) if key else []
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(key))
    by_id = {r["doc_id"]: r for r in found}
    for key, text, *_ in rows:
        words, hit, keys = pattern.findall(_lower(text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    keys |= owners
                    hit.update(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(keys)).encode()).hexdigest()
        row = by_id[key]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"]) == (len(words), len(hit), len(keys), digest)
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))


def test_mix_meets_every_target(docs, rows):
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    sizes = sum(r["size"] for r in found)
    assert math.isclose(sum({r["source"]: r["target"] for r in found}.values()), 1.5 * sizes)
    again = mix_sources(docs.repartition(5)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))


def test_language_model_base_scores_and_gain(docs, rows):
    found = score_texts(docs, docs, turns=2, carried_words=50)
    tokens = {key: [*WORD.findall(_lower(text or "")), "\n"] for key, text, *_ in rows}
    counts = Counter(t for words in tokens.values() for t in words)
    total, distinct = sum(counts.values()), len(counts)
    for row in found.collect():
        words = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), len(words), total)
        assert row["score"] < 0


def test_words_of_a_single_text_keep_their_probability(spark):
    # Made-up words: each text repeats one that no other text has.
    texts = [(i, " ".join(["the", f"word{i}"] * 300)) for i in range(24)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert all(r["score"] > r["base_score"] for r in score_texts(docs, docs).collect())


def _labelled(spark):
    """Made-up plain texts, labelled 1, and texts of symbols and shouting, labelled 0."""
    rng = random.Random(3)
    words = ["the", "river", "was", "quiet", "and", "people", "walked", "along", "banks", "until", "evening"]
    plain = ["\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(4)) for _ in range(60)]
    noisy = ["\n".join(" ".join(w.upper() + "###" for w in rng.choices(words, k=12)) for _ in range(4)) for _ in range(60)]
    texts = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(noisy, plain) for x in pair)]
    return spark.createDataFrame(texts, "doc_id long, text string, quality int")


def test_quality_models_separate_noise_from_prose(spark, docs):
    labelled = _labelled(spark)
    labels = labelled.select("doc_id", "quality")
    train, test = labelled.where("doc_id < 80").drop("quality"), labelled.where("doc_id >= 80")
    scored = score_quality(test, fit_quality(train, labels)).collect()
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in scored)
    ruled = apply_line_rules(test, fit_lines(train, labels)).collect()
    assert all(r["kept"] == bool(r["quality"]) for r in ruled if not r["base_failed"])
    assert any(not r["base_failed"] for r in ruled)
    # Odd rows and empty tables give results as well.
    model = fit_quality(train, labels)
    assert score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


def test_line_rules_learn_from_the_ends_of_texts(spark):
    # Made-up texts: the bad ones differ from the good ones only after 70 lines.
    rng = random.Random(4)
    words = ["the", "river", "was", "quiet", "and", "people", "walked", "along", "banks", "until", "evening"]
    plain = lambda n: [" ".join(rng.choices(words, k=8)) + "." for _ in range(n)]
    noisy = lambda n: [" ".join(w.upper() + "###" for w in rng.choices(words, k=8)) for _ in range(n)]
    texts = [(i, "\n".join(plain(70) + (plain(350) if i % 2 else noisy(350)))) for i in range(20)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    model = fit_lines(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), labels)
    tests = spark.createDataFrame([(1, "\n".join(plain(9))), (2, "\n".join(noisy(9)))], "doc_id long, text string")
    shares = {r["doc_id"]: r["content_share"] for r in apply_line_rules(tests, model).collect()}
    assert shares[1] > 0.9 and shares[2] < 0.1


def test_line_rule_counts(spark):
    run = "a b c d e f g h"
    text = f"{run}\n{run}\n é# \n\n é# \nlast"
    labelled = _labelled(spark).drop("quality").limit(0)
    model = fit_lines(labelled, spark.createDataFrame([], "doc_id long, quality int"))
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in apply_line_rules(frame, model).collect()}
    assert tuple(found[1])[2:8] == (19, 24, 2, 2, 16, True)
    assert tuple(found[2])[2:8] == tuple(found[3])[2:8] == (0, 0, 0, 0, 0, True)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == 0
    assert mix_sources(none).count() == 0
    assert score_texts(none, none, turns=1).count() == 0
    assert find_benchmark_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_mix_of_a_table_with_clashing_columns(docs):
    """Extra columns may have any name, also those that the mix uses itself."""
    names = ["words", "cut", "epochs", "rest", "key", "deal", "part_words", "column_0", "_source"]
    odd = docs.drop("score").withColumns({name: F.lit(name) for name in names})
    found, plain = mix_sources(odd), mix_sources(docs)
    assert found.columns == ["doc_id", "text", "source", *names, "size", "source_size", "target", "taken"]
    results = ["doc_id", "size", "source_size", "target", "taken"]
    assert sorted(map(str, found.select(results).collect())) == sorted(map(str, plain.select(results).collect()))
    assert all(r[name] == name for r in found.collect() for name in names)


@pytest.fixture(scope="module")
def chains():
    """Line features of short invented texts, their kinds, a model, and the score of every labelling."""
    rng = np.random.default_rng(2)
    model = LineModel(rng.normal(size=12), rng.normal(size=(2, 2)))
    bounds = np.array([0, 3, 3, 4, 9])
    x = rng.normal(size=(9, 12))

    def score(model, kinds, start, stop):
        moves = sum(model.move[a, b] for a, b in zip(kinds, kinds[1:]))
        return moves + sum(float(x[start + i] @ model.emit) for i, kind in enumerate(kinds) if kind)

    return x, rng.integers(0, 2, 9), bounds, model, score


def test_lines_are_decoded_to_the_best_of_all_labellings(chains):
    x, _, bounds, model, score = chains
    found = model.decode(x, bounds).astype(int)
    for start, stop in zip(bounds, bounds[1:]):
        best = max(product((0, 1), repeat=stop - start), key=lambda kinds: score(model, kinds, start, stop))
        assert tuple(found[start:stop]) == best


def test_slope_of_the_line_model_matches_all_labellings(chains):
    x, y, bounds, model, score = chains

    def likelihood(theta):
        at, total = LineModel(theta[:12], theta[12:].reshape(2, 2)), 0.0
        for start, stop in zip(bounds, bounds[1:]):
            every = [score(at, kinds, start, stop) for kinds in product((0, 1), repeat=stop - start)]
            total += score(at, tuple(y[start:stop]), start, stop) - np.logaddexp.reduce(every)
        return total

    theta, first = np.concatenate([model.emit, model.move.ravel()]), np.zeros(9, bool)
    first[[0, 3, 4]] = True
    numeric = [(likelihood(theta + d) - likelihood(theta - d)) / 2e-5 for d in 1e-5 * np.eye(16)]
    assert _slope(model, x, y, first) == pytest.approx(numeric, abs=1e-6)
