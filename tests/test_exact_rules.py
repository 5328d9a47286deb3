"""Edge values of ratings, ids, separators, distinct counts and recommendation ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateful.functions.reviews import is_well_formed_id, parse_rating
from plateful.functions.text import tokenize
from plateful.plans import approx, recommender
from plateful.sources.csv_tables import read_csv_table


def test_only_decimal_numbers_are_ratings(spark):
    given = {" 4": 4.0, "4.0 ": 4.0, "4.": 4.0, ".5": 0.5, "4e0": 4.0, "4d": None, "5f": None, "0x1p1": None, "\t4": None, "4\n": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in given], "stars string").select("stars", parse_rating("stars")).collect()
    assert {r[0]: r[1] for r in rows} == given


def test_ids_end_where_they_end(spark):
    key = "a" * 22
    rows = spark.createDataFrame([(key,), (key + "\n",), ("\n" + key,)], "k string").select(is_well_formed_id("k")).collect()
    assert [r[0] for r in rows] == [True, False, False]


def test_separators_before_a_line_separator_character(spark):
    row = spark.createDataFrame([("foo \u2028",)], "t string").select(tokenize("t")).first()
    assert row[0] == ["foo", "\u2028"]


def test_distinct_reviewers_are_close_for_every_business(spark, sf001):
    cur = approx.current(spark, sf001, ["business_id", "user_id"]).where("business_id is not null")
    counts = {r[0]: r[1] for r in cur.groupBy("business_id").agg(F.countDistinct("user_id")).collect()}
    found = {r[0]: r[1] for r in approx.approx_distinct_reviewers(spark, sf001).collect()}
    assert found.keys() == counts.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in counts.items())


def test_equal_users_are_recommended_by_id(spark):
    ratings = [(u, i, 5.0 if i % 2 else 1.0) for u in range(1, 31) for i in range(1, 7)]
    model = recommender.fit_als(spark.createDataFrame(ratings, "user int, item int, rating double"))
    ranked = recommender.ranked_recommendations(model.recommendForAllItems(3), model.userFactors, "item", "user", 3).collect()
    factors = {r["id"]: tuple(r["features"]) for r in model.userFactors.collect()}
    listed = {(r["item"], r["user"]) for r in ranked}
    for item, user in listed:
        assert all((item, other) in listed for other in factors if other < user and factors[other] == factors[user])


def test_csv_columns_go_by_name(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as f:
        f.write('b,a\n1,"x, y"\n')
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    assert read_csv_table(spark, f"{scratch}/t.csv", schema).collect() == [("x, y", 1)]
    with pytest.raises(ValueError, match="unknown"):
        read_csv_table(spark, f"{scratch}/t.csv", T.StructType([schema["a"]]))
