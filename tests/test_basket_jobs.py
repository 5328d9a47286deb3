"""Basket jobs against their DuckDB reference statements."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from plateful.operators import itemsets
from plateful.operators.itemsets import containment_pairs, frequent_itemsets, single_item_rules, suggest_items
from plateful.plans import baskets as B
from plateful.sources import tables
from tests.oracle import assert_same_rows

CASES = [
    (B.liked_baskets, B.LIKED_BASKETS_SQL),
    (B.basket_shard_scan, B.BASKET_SHARD_SCAN_SQL),
    (B.item_frequency, B.ITEM_FREQUENCY_SQL),
    (B.auto_min_support, B.AUTO_MIN_SUPPORT_SQL),
    (B.frequent_itemsets, B.FREQUENT_ITEMSETS_SQL),
    (B.itemset_support, B.ITEMSET_SUPPORT_SQL),
    (B.itemset_subset_pairs, B.ITEMSET_SUBSET_PAIRS_SQL),
    (B.basket_size_profile, B.BASKET_SIZE_PROFILE_SQL),
    (B.shard_basket_rules, B.SHARD_BASKET_RULES_SQL),
    (B.rules_for_item, B.RULES_FOR_ITEM_SQL),
    (B.basket_rules, B.BASKET_RULES_SQL),
    (B.basket_rule_lift, B.BASKET_RULE_LIFT_SQL),
    (B.basket_recommendations, B.BASKET_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_baskets_by_hand_with_and_without_repeats(spark):
    from datetime import datetime

    at = datetime(2020, 1, 1)
    businesses = spark.createDataFrame(
        [
            ("b1", "Joe's Pizza", "Toronto", "Restaurants, Pizza"),
            ("b2", "Café Olé", "North Toronto", "Restaurants"),
            ("b3", "Ñú", "Toronto", "Restaurants"),  # nothing left after normalising
            ("b4", "Far Diner", "Ottawa", "Restaurants"),
            ("b5", "Shoe Shop", "Toronto", "Shopping"),
        ],
        "business_id string, name string, city string, categories string",
    )
    rows = [
        ("r1", "u1", "b1", "5", "t", 1, 0, 0),
        ("r2", "u1", "b1", "3.0", "t", 0, 0, 0),    # second liked review of b1
        ("r3", "u1", "b2", "4", "t", 2, 1, 0),
        ("r4", "u1", "b4", "5", "t", 0, 0, 0),      # out of scope
        ("r5", "u2", "b1", "2", "t", 0, 0, 0),      # not liked
        ("r6", "u2", "b2", "5", "t", None, 0, 0),   # votes incomplete
        ("r7", "u3", "b3", "5", "t", 0, 0, 0),      # empty item
        ("r8", "u3", "b5", "5", "t", 0, 0, 0),      # not a restaurant
        ("r9", "u4", "b2", " 4 ", "t", 0, 0, 0),
        ("r10", None, "b2", "5", "t", 0, 0, 0),     # no user
    ]
    reviews = spark.createDataFrame(
        [(r, u, b, s, at, t, x, y, z, at) for r, u, b, s, t, x, y, z in rows],
        "review_id string, user_id string, business_id string, stars string, date timestamp_ntz, text string, "
        "useful int, funny int, cool int, ingested_at timestamp_ntz",
    )
    sets = {r["user_id"]: (r["items"], r["n_items"]) for r in B.liked_basket_table(reviews, businesses).collect()}
    assert sets == {"u1": (["CafOl", "JoesPizza"], 2), "u4": (["CafOl"], 1)}
    bags = {
        r["user_id"]: (sorted(r["items"]), r["n_items"])
        for r in B.liked_basket_table(reviews, businesses, distinct=False).collect()
    }
    assert bags == {"u1": (["CafOl", "JoesPizza", "JoesPizza"], 3), "u4": (["CafOl"], 1)}


def test_containment_with_an_item_in_most_baskets(spark):
    """Holders of the common item are dealt over several tasks, and every pair is found once."""
    baskets = [["all"] + [f"i{j}" for j in range(8) if i >> j & 1] for i in range(256)] + [["rare"], []]
    sets = [["all"], ["all", "i1"], ["i1", "i2", "all"], ["all", "rare"], ["rare"], ["unknown"]]
    holders = spark.createDataFrame([(b, i) for i, b in enumerate(baskets)], "held array<string>, n int")
    found = containment_pairs(spark.createDataFrame([(s,) for s in sets], "items array<string>"), holders).collect()
    wanted = {(tuple(s), i) for s in sets for i, b in enumerate(baskets) if set(s) <= set(b)}
    assert len(found) == len(wanted) and {(tuple(r["items"]), r["n"]) for r in found} == wanted


def test_suggestions_by_hand(spark):
    baskets = spark.createDataFrame([(["a", "b"],)] * 3 + [(["a", "c"],)] * 2 + [(["a"],), (["d"],)], "items array<string>")
    rules = single_item_rules(frequent_itemsets(baskets, 2))
    found = {(tuple(r["items"]), r["rank"]): (r["item"], round(r["confidence"], 1), r["support"]) for r in suggest_items(baskets, rules, 1).collect()}
    assert found == {(("a",), 1): ("b", 50.0, 3), (("a", "b"), 1): ("c", 33.3, 2), (("a", "c"), 1): ("b", 50.0, 3)}


def test_suggestions_from_runs_and_parts_match_plain_ones(spark, monkeypatch):
    """Rules are joined by runs of two and by parts of three baskets, and one basket holds most items."""
    monkeypatch.setattr(itemsets, "_RULE_RUN", 2)
    monkeypatch.setattr(itemsets, "_HOLDERS", 3)
    names = "abcdefghij"
    baskets = [sorted({names[i * j % 10] for j in range(1, 2 + i % 4)} | {"a"}) for i in range(30)] + [list(names[1:9])]
    table = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    rules = single_item_rules(frequent_itemsets(table, 2)).persist()
    plain = [(set(r["antecedent"]), r["item"], (r["confidence"], r["support_all"])) for r in rules.collect()]
    wanted = set()
    for held in {tuple(b) for b in baskets}:
        best = {}
        for antecedent, item, strength in plain:
            if antecedent <= set(held) and item not in held:
                best[item] = max(best.get(item, strength), strength)
        order = sorted(best, key=lambda i: (-best[i][0], -best[i][1], i))[:2]
        wanted |= {(held, rank, item, *best[item]) for rank, item in enumerate(order, 1)}
    found = suggest_items(table, rules, 2).collect()
    assert len(found) == len(wanted) and {(tuple(r[0]), *r[1:]) for r in found} == wanted


def test_shard_files_read_in_splits_match_the_line_table(spark, sf001, scratch):
    """The lines of each shard as a text file, cut into splits of 500 bytes."""
    lines = tables.basket_lines(spark, sf001).orderBy("shard", "line_no").collect()
    for shard in {r["shard"] for r in lines}:
        end = "\r\n" if shard.endswith("1.csv") else "\n"
        with open(f"{scratch}/{shard}", "w", newline="") as file:
            file.write(end.join(r["line"] for r in lines if r["shard"] == shard))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "500")
    try:
        scanned = B.scan_shard_files(spark, scratch)
        assert scanned.rdd.getNumPartitions() > len(set(r["shard"] for r in lines))
        assert_same_rows(scanned, sf001, B.BASKET_SHARD_SCAN_SQL)
    finally:
        spark.conf.set(size, before)
    assert_same_rows(B.shard_file_rules(spark, scratch), sf001, B.SHARD_BASKET_RULES_SQL)


def test_backtest_of_rules_matches_a_plain_one(spark, sf001, scratch):
    lines = tables.basket_lines(spark, sf001).select("shard", "line").collect()
    # The table has few shards at this scale, so its lines are dealt over twelve files.
    dealt = [(f"part-{i % 12:02}.csv", r["line"]) for i, r in enumerate(lines)]
    for shard in {s for s, _ in dealt}:
        with open(f"{scratch}/{shard}", "w", newline="") as file:
            file.write("\n".join(line for s, line in dealt if s == shard))
    test_shards = {"part-04.csv", "part-09.csv"}
    table = spark.createDataFrame(dealt, "shard string, line string")
    train, test = (
        [r["items"] for r in B.line_baskets(table.where(F.col("shard").isin(test_shards) == held)).collect()] for held in (False, True)
    )
    mined = frequent_itemsets(spark.createDataFrame([(b,) for b in train], "items array<string>"))
    rules = [(set(r["antecedent"]), r["item"], r["confidence"], r["support_all"]) for r in single_item_rules(mined).collect()]
    counts = Counter(item for b in train for item in b)
    popular = sorted(counts, key=lambda item: (-counts[item], item))
    expected = {}
    for basket in test:
        for item in basket if len(basket) > 1 else []:
            given = set(basket) - {item}
            best = {}
            for antecedent, found, confidence, support in rules:
                if antecedent <= given and found not in given:
                    best[found] = max(best.get(found, (0, 0)), (confidence, support))
            top = sorted(best, key=lambda i: (-best[i][0], -best[i][1], i))[:10]
            row = expected.setdefault(len(given), [0, 0, 0, 0])
            hits = (True, bool(top), item in top, item in [i for i in popular if i not in given][:10])
            expected[len(given)] = [a + b for a, b in zip(row, hits)]
    assert sum(row[2] for row in expected.values()) > 0
    for found in (B.rule_backtest(table), B.shard_file_backtest(spark, scratch)):
        assert {r[0]: list(r[1:]) for r in found.collect()} == expected


def test_backtest_with_an_item_in_every_basket(spark):
    """Made-up baskets: each holds the common item and one of 400 others, so every other item is suggested to all."""
    lines = [(f"s{i % 5}", f"all, i{i // 10}") for i in range(4000)]
    found = B.rule_backtest(spark.createDataFrame(lines, "shard string, line string")).collect()
    # The common item is always found, and of the others only the ten that are suggested to everyone, with two cases each.
    assert [tuple(r) for r in found] == [(1, 1600, 1600, 820, 820)]


# Made-up items: one basket holds all of them, and each neighbouring pair is a basket too.
LONG = [f"i{j:03}" for j in range(800)]
PAIRS = [LONG[j:j + 2] for j in range(0, len(LONG), 2)]


@pytest.mark.parametrize(
    "job,n_rows",
    [(B.frequent_itemsets, 1200), (B.itemset_subset_pairs, 800), (B.shard_basket_rules, 800), (B.rules_for_item, 1)],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_shards_with_a_very_long_basket(spark, scratch, job, n_rows):
    lines = [("a.csv", i, ",".join(b)) for i, b in enumerate([LONG, *PAIRS])]
    spark.createDataFrame(lines, "shard string, line_no long, line string").write.parquet(f"{scratch}/basket_lines.parquet")
    assert job(spark, scratch).count() == n_rows


@pytest.mark.parametrize(
    "job,n_rows", [(B.basket_rules, 800), (B.basket_rule_lift, 800), (B.basket_recommendations, 1)], ids=lambda x: getattr(x, "__name__", "")
)
def test_liked_restaurants_with_a_very_long_basket(spark, scratch, job, n_rows):
    """The last user likes one restaurant of a pair, so the other one is suggested."""
    from datetime import datetime

    at = datetime(2020, 1, 1)
    spark.createDataFrame(
        [(i, i, "Toronto", "Restaurants") for i in LONG], "business_id string, name string, city string, categories string"
    ).write.parquet(f"{scratch}/businesses.parquet")
    liked = [(f"u{u}", i) for u, b in enumerate([LONG, *PAIRS, LONG[:1]]) for i in b]
    spark.createDataFrame(
        [(f"r{n}", u, i, "5", at, "t", 0, 0, 0, at) for n, (u, i) in enumerate(liked)], tables.REVIEW_SCHEMA
    ).write.parquet(f"{scratch}/reviews.parquet")
    assert job(spark, scratch).count() == n_rows
