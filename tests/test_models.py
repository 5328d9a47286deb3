"""Model behaviour on planted data built here: ALS and the sentiment SVM."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plateful.operators import metrics as M
from plateful.plans import recommender as RC
from plateful.plans import sentiment as S


def _planted_ratings(spark):
    """Two user groups that like opposite item groups; user 99 appears only in test."""
    rng = random.Random(5)
    rows = []
    for u in range(1, 41):
        for i in range(1, 31):
            liked = (u <= 20) == (i <= 15)
            if rng.random() < 0.6:
                rating = (5.0 if liked else 1.0) + rng.choice([-0.5, 0.0, 0.0])
                rows.append((f"r{u}-{i}", u, i, f"user{u}", f"place{i}", max(1.0, rating)))
    rows.append(("cold", 99, 1, "user99", "place1", 3.0))
    df = spark.createDataFrame(rows, "review_id string, user int, item int, user_name string, business_name string, rating double")
    test_ids = {r[0] for r in rows if rng.random() < 0.2} | {"cold"}
    split = df.withColumn("test", F.col("review_id").isin(*test_ids))
    return df, split.where(~F.col("test")), split.where(F.col("test"))


def test_als_beats_the_mean_and_ranks_own_group_first(spark):
    df, train, test = _planted_ratings(spark)
    model = RC.als().fit(train)
    scored = model.transform(test)
    assert scored.where(F.col("review_id") == "cold").count() == 0
    m = M.regression_metrics(scored, "rating", "prediction").first()
    mean = train.agg(F.avg("rating")).first()[0]
    base = scored.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert m["rmse"] < base
    ratings = RC.Ratings(df, df.select("user", "user_name").distinct(), df.select("item", "business_name").distinct())
    recs = RC.user_recommendations(model, ratings, k=5).collect()
    assert recs
    for r in recs:
        assert (r["user"] <= 20) == (r["item"] <= 15)
        assert r["score"] >= 0
    factors = model.userFactors.select(F.explode("features").alias("f"))
    assert factors.where(F.col("f") < 0).count() == 0


def test_grid_search_picks_its_lowest_rmse(spark):
    _, train, test = _planted_ratings(spark)
    points = RC.grid_search(train, test, ranks=(2, 4), regs=(0.01, 0.3))
    best = RC.best_point(points)
    assert min(points, key=lambda p: p[2])[:2] == best


def _planted_docs(spark):
    """Shared filler words; 'tasty' only in positives, 'awful' only in negatives."""
    rng = random.Random(11)
    filler = ["food", "place", "table", "menu", "night", "order", "staff", "went", "ordered", "plate"]
    rows = []
    for n in range(400):
        label = 1 if n % 3 else 0
        words = rng.choices(filler, k=12) + (["tasty"] if label else ["awful"]) * 2
        rng.shuffle(words)
        rows.append((f"d{n}", " ".join(words), label))
    df = spark.createDataFrame(rows, "review_id string, text string, label int")
    return df.withColumn("terms", F.split("text", " ")).withColumn("label", F.col("label").cast("double"))


def test_svm_separates_planted_words(spark):
    docs = _planted_docs(spark)
    train, test = docs.where(~F.col("review_id").endswith("7")), docs.where(F.col("review_id").endswith("7"))
    model = S.SentimentModel(S.classifier_pipeline().fit(train), [])
    scored = model.score(test)
    wrong = scored.where(F.col("prediction") != F.col("label").cast("int")).count()
    assert wrong == 0
    weights = dict(zip(model.vocabulary, model.weights))
    assert max(weights, key=weights.get) == "tasty"
    assert min(weights, key=weights.get) == "awful"
    table = S.term_weight_table(model, k=3).collect()
    assert {(r["side"], r["rank"]): r["term"] for r in table}[("positive", 1)] == "tasty"
