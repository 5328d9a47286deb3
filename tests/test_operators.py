"""Hand-computed cases for the operators, on small rows built here."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from plateful.functions.baskets import format_basket_line, item_set, parse_basket_line
from plateful.functions.reviews import sentiment_label, split_bucket, valid_rating
from plateful.functions.text import clean_text, merge_phrases, normalize_name, tokenize, trigrams
from plateful.operators import itemsets as I
from plateful.operators import metrics as M
from plateful.operators import text_features as TF
from plateful.operators import current as current_module
from plateful.operators.current import current_reviews
from plateful.operators.dense_ids import dense_ids, number_rows


def test_dirty_stars_and_labels(spark):
    df = spark.createDataFrame([(s,) for s in ["0", "2", "3", "4.0", "5", "8", "abc", None, " 4", "5 stars"]], "stars string")
    got = [r[0] for r in df.select(valid_rating("stars")).collect()]
    assert got == [None, 2.0, 3.0, 4.0, 5.0, None, None, None, 4.0, None]
    labels = spark.createDataFrame([(x,) for x in [1.0, 2.0, 3.0, 4.0, 5.0, None]], "r double")
    assert [r[0] for r in labels.select(sentiment_label("r")).collect()] == [0, 0, 0, 1, 1, None]


def test_clean_text_deletes_ascii_punctuation_digits_and_breaks(spark):
    df = spark.createDataFrame([("It's 5* good\nfood!",), ("a…b “q” café\t1",), (None,)], "t string")
    assert [r[0] for r in df.select(clean_text("t")).collect()] == ["Its  goodfood", "a…b “q” café", None]


def test_normalize_name(spark):
    df = spark.createDataFrame([("Café 21 & Co.",), ("寿司",), (None,)], "n string")
    assert [r[0] for r in df.select(normalize_name("n")).collect()] == ["Caf21Co", "", None]


def test_basket_lines_parse_to_the_same_set(spark):
    lines = ['"A, B"', '"[B, A]"', '"A, , B"', 'A,B', '"[A, , B, A]"']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(parse_basket_line("line").alias("items")).select("items", item_set("items").alias("s")).collect()
    assert all(r["s"] == ["A", "B"] for r in rows)
    assert rows[-1]["items"] == ["A", "B", "A"]
    empty = spark.createDataFrame([('""',), ("[]",), (" , ",)], "line string")
    assert all(r[0] == [] for r in empty.select(parse_basket_line("line")).collect())


def test_format_basket_line_round_trips(spark):
    df = spark.createDataFrame([(["A", "B"],), (["Solo"],)], "items array<string>")
    lines = [r[0] for r in df.select(format_basket_line("items")).collect()]
    assert lines == ['"A, B"', "Solo"]
    back = spark.createDataFrame([(x,) for x in lines], "line string").select(item_set(parse_basket_line("line")))
    assert [r[0] for r in back.collect()] == [["A", "B"], ["Solo"]]


def _baskets(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "items array<string>").select(item_set("items").alias("items"))


def test_itemsets_and_rules_by_hand(spark):
    baskets = _baskets(spark, [["A", "B", "C"], ["C", "A", "B"], ["A", "B"], ["A", "A"], ["D"]])
    assert I.auto_min_count(baskets) == 2
    sets = {tuple(r["items"]): r["n_baskets"] for r in I.frequent_itemsets(baskets).collect()}
    assert sets == {("A",): 4, ("B",): 3, ("C",): 2, ("A", "B"): 3, ("A", "C"): 2, ("B", "C"): 2, ("A", "B", "C"): 2}
    rules = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
        for r in I.association_rules(I.frequent_itemsets(baskets)).collect()
    }
    assert len(rules) == 12
    assert rules[(("A",), ("B",))] == pytest.approx(75.0)
    assert rules[(("A",), ("B", "C"))] == pytest.approx(50.0)
    assert rules[(("A", "B"), ("C",))] == pytest.approx(66.6667, abs=1e-3)
    assert rules[(("C",), ("A", "B"))] == pytest.approx(100.0)


def test_support_threshold_is_met_exactly(spark):
    rows = [["X", f"f{i}"] for i in range(7)] + [[f"g{i}"] for i in range(93)]
    sets = {tuple(r["items"]) for r in I.frequent_itemsets(_baskets(spark, rows), 7).collect()}
    assert ("X",) in sets


def test_itemsets_and_rules_match_brute_force(spark):
    rng = random.Random(7)
    universe = list("ABCDEFG")
    rows = [rng.sample(universe, rng.randint(1, 5)) for _ in range(60)]
    min_count = 4
    baskets = _baskets(spark, rows)
    got = {tuple(r["items"]): r["n_baskets"] for r in I.frequent_itemsets(baskets, min_count).collect()}
    expected = {}
    for k in range(1, len(universe) + 1):
        for combo in itertools.combinations(sorted(universe), k):
            n = sum(set(combo) <= set(b) for b in rows)
            if n >= min_count:
                expected[combo] = n
    assert got == expected
    rules = I.association_rules(I.frequent_itemsets(baskets, min_count)).collect()
    assert len(rules) == sum(2 ** len(s) - 2 for s in expected if len(s) >= 2)
    assert all(0 < r["confidence"] <= 100 for r in rules)
    itemsets = I.frequent_itemsets(baskets, min_count)
    lifted = I.rule_lift(I.association_rules(itemsets), itemsets, len(rows)).collect()
    assert len(lifted) == len(rules)
    for r in lifted:
        a, c = set(r["antecedent"]), set(r["consequent"])
        p_a, p_c = (sum(x <= set(b) for b in rows) / len(rows) for x in (a, c))
        p_ac = sum((a | c) <= set(b) for b in rows) / len(rows)
        assert math.isclose(r["lift"], p_ac / (p_a * p_c)) and math.isclose(r["leverage"], p_ac - p_a * p_c, abs_tol=1e-12)
    support = I.containment_support(baskets).collect()
    for r in support:
        s = set(r["items"])
        assert r["n_equal"] == sum(set(b) == s for b in rows)
        assert r["n_containing"] == sum(s <= set(b) for b in rows)


def test_tokens_follow_the_ml_tokenizer(spark):
    texts = ["a b  c d e", " lead", "trail  ", "", "   ", "A B c", "x\x0by\x0cz", "Mixed Case"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ours = [r[0] for r in df.select(tokenize("text")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="text", outputCol="w").transform(df).select("w").collect()]
    assert ours == theirs
    grams = df.limit(1).select(trigrams(tokenize("text"))).first()[0]
    assert grams == ["c d e"]


def test_phrase_merging_chains(spark):
    df = spark.createDataFrame([("a b c d e",), ("xa b cx",)], "t string")
    got = [r[0] for r in df.select(merge_phrases("t", ["a b c", "c d e"])).collect()]
    assert got == ["a_b_c_d_e", "xa_b_cx"]


def test_idf_is_smoothed_natural_log(spark):
    docs = spark.createDataFrame([("1", ["a", "b", "a"]), ("2", ["a", "c"]), ("3", ["a"])], "review_id string, terms array<string>")
    tf = TF.term_counts(docs)
    counts = TF.restrict_to_vocabulary(tf, TF.vocabulary(tf))
    got = {r["term"]: r["w"] for r in counts.select("term", TF.idf(3, F.col("df")).alias("w")).distinct().collect()}
    assert got["a"] == pytest.approx(0.0)
    assert got["b"] == pytest.approx(math.log(2)) and got["c"] == pytest.approx(math.log(2))


def test_classification_metrics_by_hand(spark):
    rows = [(1, 1)] * 4 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 3
    df = spark.createDataFrame(rows, "label int, prediction int")
    m = M.classification_metrics(df).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (4, 1, 2, 3)
    assert m["weighted_f1"] == pytest.approx(0.70303, abs=1e-5)
    assert m["area_under_roc"] == pytest.approx(0.70833, abs=1e-5)
    assert m["area_under_pr"] == pytest.approx(0.76667, abs=1e-5)
    nothing = spark.createDataFrame([(1, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int")
    assert M.classification_metrics(nothing).first()["area_under_pr"] == pytest.approx(0.5)


def test_hard_areas_equal_spark_evaluators(spark):
    rng = random.Random(3)
    rows = [(float(rng.random() < 0.6), float(rng.random() < 0.5)) for _ in range(200)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = M.classification_metrics(df).first()
    roc, pr = M.score_areas(df, "label", "prediction")
    assert m["area_under_roc"] == pytest.approx(roc, abs=1e-9)
    assert m["area_under_pr"] == pytest.approx(pr, abs=1e-9)


def test_regression_metrics_by_hand(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "rating double, prediction double")
    m = M.regression_metrics(df).first()
    assert m["rmse"] == pytest.approx(1.1547, abs=1e-4)
    assert m["r2"] == pytest.approx(-1.0)


def test_dense_ids_ignore_partitioning(spark):
    keys = [f"k{i:04d}" for i in range(500)] + ["b", "a", "c", "-x", "Z"]
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = {r["key"]: r["n"] for r in dense_ids(df, "key", "n", num_partitions=5).collect()}
    assert [got[k] for k in sorted(keys)] == list(range(1, len(keys) + 1))
    small = spark.createDataFrame([("b",), ("a",), ("c",)], "key string").repartition(3)
    assert {r["key"]: r["n"] for r in dense_ids(small, "key", "n").collect()} == {"a": 1, "b": 2, "c": 3}
    ranked = number_rows(spark.createDataFrame([("x", 2), ("y", 5), (None, 5)], "c string, n int"),
                         [F.col("n").desc(), F.col("c").asc_nulls_last()], "rank")
    assert {r["c"]: r["rank"] for r in ranked.collect()} == {"y": 1, None: 2, "x": 3}


def test_split_bucket_is_md5_based(spark):
    import hashlib

    ids = ["abc", "Zz-_09", "x" * 22]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id string").select(split_bucket("id", 1)).collect()]
    assert got == [int(hashlib.md5(f"1:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]


SCHEMA = (
    "review_id string, user_id string, business_id string, stars string, date timestamp_ntz, text string, "
    "useful int, funny int, cool int, ingested_at timestamp_ntz"
)


def _row(rid, stars, text, at, user="u"):
    return (rid, user, "b", stars, datetime(2020, 1, 1), text, 1, 1, 1, datetime(2020, 1, 1, at))


def test_current_version_tie_breaks(spark):
    rows = [
        _row("r1", "3", "old", 1), _row("r1", "4", "new", 2),          # later arrival wins
        _row("r2", "4", "aaa", 5), _row("r2", "2", "bbb", 5),           # tie: greatest text
        _row("r3", None, "same", 5), _row("r3", "1", "same", 5),        # then greatest stars, null lowest
        _row("r4", "5", None, 5), _row("r4", "1", "t", 5),              # null text is lowest
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["review_id"]: (r["stars"], r["text"]) for r in current_reviews(df).collect()}
    assert got == {"r1": ("4", "new"), "r2": ("2", "bbb"), "r3": ("1", "same"), "r4": ("1", "t")}


def test_narrow_current_versions_equal_full_rows(spark, monkeypatch):
    rows = [
        _row("r1", "3", "old", 1), _row("r1", "4", "new", 2),
        _row("r2", "4", "aaa", 5), _row("r2", "2", "bbb", 5),           # decided by text alone
        _row("r3", "2", "x", 5), _row("r3", "2", "x", 5),               # identical re-delivery
        _row("r4", "5", None, 5), _row("r4", "1", "t", 5),
        (("r5", None, "b", "4", None, "t", 1, 1, 1, datetime(2020, 1, 1, 5))),
        (("r5", "b", None, "4", None, "t", 1, 1, 1, datetime(2020, 1, 1, 5))),  # nulls swapped
        _row("r6", "1", "z", 5, user="v"), _row("r6", "1", "z", 5, user="w"),   # differ past text
        _row("r7", "5", "only", 7),
        _row("r8", "5", "p" * 70 + "a", 5), _row("r8", "1", "p" * 70 + "b", 5),  # differ past the prefix
        _row("r9", "2", "q" * 64, 5), _row("r9", "4", "q" * 64 + " ", 5),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    cols = ["user_id", "business_id", "stars", "date", "useful", "funny", "cool", "ingested_at"]
    full = sorted(current_reviews(df).select("review_id", *cols).collect())
    narrow = current_reviews(df, cols)
    assert narrow.columns == ["review_id", *cols]
    assert sorted(narrow.collect()) == full
    monkeypatch.setattr(current_module, "MAX_BROADCAST_CONTESTED", 0)
    assert sorted(current_reviews(df, cols).collect()) == full
    flagged = df.withColumn("text_len", F.length("text")).withColumn("p", F.lit(1))
    with_flag = current_reviews(flagged, ["stars", "text_len", "p"]).collect()
    assert sorted(with_flag) == sorted(current_reviews(flagged).select("review_id", "stars", "text_len", "p").collect())
    uncontested = df.where(~F.col("review_id").isin("r8", "r9"))
    assert sorted(current_reviews(uncontested, cols).collect()) == [r for r in full if r["review_id"] not in ("r8", "r9")]


def test_vocabulary_cut_keeps_top_terms_and_breaks_ties_by_term(spark):
    rows = [("d1", "a", 5), ("d1", "b", 3), ("d2", "c", 3), ("d2", "d", 3), ("d3", "e", 1), ("d3", "b", 1)]
    tf = spark.createDataFrame(rows, "review_id string, term string, tf long")
    # totals: a 5, b 4, c 3, d 3, e 1
    assert TF.vocabulary_terms(TF.vocabulary(tf, 3)) == ["a", "b", "c"]
    assert TF.vocabulary_terms(TF.vocabulary(tf, 2)) == ["a", "b"]
    assert TF.vocabulary_terms(TF.vocabulary(tf, 10)) == ["a", "b", "c", "d", "e"]
    assert {r["term"]: r["df"] for r in TF.vocabulary(tf, 10).collect()}["b"] == 2
