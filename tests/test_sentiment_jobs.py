"""Sentiment jobs: held-out quality, term weights and scoring, by property."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plateful.plans import reviews as R
from plateful.plans import sentiment as S
from plateful.plans import text as X
from plateful.functions.reviews import split_bucket, valid_rating


def _f1_all_positive(labels: list[int]) -> float:
    n, pos = len(labels), sum(labels)
    f1_pos = 2 * pos / (2 * pos + (n - pos)) if pos else 0.0
    return pos / n * f1_pos


@pytest.fixture(scope="module")
def predictions(spark, sf001):
    return S.sentiment_test_predictions(spark, sf001).collect()


def test_predictions_cover_the_test_documents(spark, sf001, predictions):
    docs = X.merge_phrases(spark, sf001).select("review_id", split_bucket("review_id", 42).alias("b"))
    test_ids = {r["review_id"] for r in docs.where("b >= 80").collect()}
    assert {r["review_id"] for r in predictions} == test_ids
    assert all(r["prediction"] == (1 if r["margin"] > 0 else 0) for r in predictions)


def test_classifier_beats_always_positive(spark, sf001, predictions):
    m = S.prediction_metrics(spark.createDataFrame(predictions)).first()
    assert m["weighted_f1"] > _f1_all_positive([r["label"] for r in predictions])
    assert m["roc_margin"] > 0.5
    assert m["n_test"] == len(predictions)


def test_metrics_are_consistent_with_predictions(spark, sf001, predictions):
    m = S.sentiment_metrics(spark, sf001).first()
    tp = sum(r["label"] == 1 and r["prediction"] == 1 for r in predictions)
    fp = sum(r["label"] == 0 and r["prediction"] == 1 for r in predictions)
    fn = sum(r["label"] == 1 and r["prediction"] == 0 for r in predictions)
    tn = len(predictions) - tp - fp - fn
    assert m["roc_hard"] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2, abs=1e-6)
    pos = [r["margin"] for r in predictions if r["label"] == 1]
    neg = [r["margin"] for r in predictions if r["label"] == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert m["roc_margin"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-6)


def test_top_terms_sides(spark, sf001):
    rows = S.top_weighted_terms(spark, sf001).collect()
    neg = sorted((r for r in rows if r["side"] == "negative"), key=lambda r: r["rank"])
    pos = sorted((r for r in rows if r["side"] == "positive"), key=lambda r: r["rank"])
    assert len(neg) == 25 and len(pos) == 25
    assert all(a["weight"] <= b["weight"] for a, b in zip(neg, neg[1:]))
    assert all(a["weight"] >= b["weight"] for a, b in zip(pos, pos[1:]))
    assert max(r["weight"] for r in neg) < min(r["weight"] for r in pos)


def test_scoring_all_reviews_agrees_with_test_margins(spark, sf001, predictions):
    scored = {r["review_id"]: r["margin"] for r in S.score_all_reviews(spark, sf001).collect()}
    with_text = R.current(spark, sf001).where(F.col("text").isNotNull()).count()
    assert len(scored) == with_text
    for r in predictions:
        assert scored[r["review_id"]] == pytest.approx(r["margin"], rel=1e-6, abs=1e-9)


def test_business_summary_counts(spark, sf001):
    rows = S.business_sentiment_summary(spark, sf001).collect()
    assert rows
    assert all(0.0 <= r["positive_share"] <= 1.0 and r["n_rated"] <= r["n_scored"] for r in rows)


def test_top_terms_lean_toward_their_own_label(spark, sf001):
    model, docs = S.fit_sentiment(spark, sf001)
    terms = S.term_weight_table(model).collect()
    train = docs.where(F.col("split") == "train").select("label", F.array_distinct("terms").alias("t"))
    n = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    counts = {
        (r["term"], r["label"]): r["c"]
        for r in train.select("label", F.explode("t").alias("term")).groupBy("term", "label")
        .agg(F.count(F.lit(1)).alias("c")).collect()
    }

    def share(term, label):
        return counts.get((term, label), 0) / n[label]

    own_neg = sum(share(r["term"], 0.0) > share(r["term"], 1.0) for r in terms if r["side"] == "negative")
    own_pos = sum(share(r["term"], 1.0) > share(r["term"], 0.0) for r in terms if r["side"] == "positive")
    assert own_neg >= 20 and own_pos >= 20


def test_phrase_weights_follow_the_model(spark, sf001):
    model, _ = S.fit_sentiment(spark, sf001)
    rows = S.phrase_weight_table(model).orderBy("phrase_rank").collect()
    assert [r["phrase"] for r in rows] == model.phrases
    weight = dict(zip(model.vocabulary, model.weights))
    for r in rows:
        assert r["token"] == r["phrase"].replace(" ", "_")
        assert r["in_vocabulary"] == (r["token"] in weight)
        assert r["weight"] == weight.get(r["token"])
    assert any(r["in_vocabulary"] for r in rows)


def test_audit_scores_every_review_by_a_model_that_never_saw_it(spark, sf001):
    rows = S.label_conflict_audit(spark, sf001).collect()
    docs = X.labelled_reviews(spark, sf001).where("text is not null")
    wanted = {r["review_id"]: (r["fold"], r["label"]) for r in docs.withColumn("fold", split_bucket("review_id", 42) % 5).collect()}
    assert len(rows) == len(wanted) and {r["review_id"]: (r["fold"], r["label"]) for r in rows} == wanted
    assert all(r["prediction"] == (r["margin"] > 0) and r["conflict"] == (r["prediction"] != r["label"]) for r in rows)
    scored = spark.createDataFrame(rows)
    assert S.prediction_metrics(scored).first()["weighted_f1"] > _f1_all_positive([r["label"] for r in rows])


def test_own_label_never_reaches_a_documents_score(spark):
    """Invented documents: turning the labels of one fold changes the scores of the other folds only."""
    words = ["good", "fine", "bad", "poor", "plain"]
    rows = [(f"r{i}", i % 2, [words[i % 5], words[i * 3 % 5], f"w{i % 7}"], float(i % 5 < 2)) for i in range(60)]
    schema = "review_id string, fold int, terms array<string>, label double"

    def margins(rows):
        return {r["review_id"]: r["margin"] for r in S.out_of_fold_scores(spark.createDataFrame(rows, schema), [], folds=2).collect()}

    turned = margins([(i, fold, terms, 1 - label if fold == 0 else label) for i, fold, terms, label in rows])
    before = margins(rows)
    same = {fold: [before[i] == pytest.approx(turned[i], abs=1e-9) for i, f, *_ in rows if f == fold] for fold in (0, 1)}
    assert all(same[0]) and not any(same[1])


def test_city_shares_agree_with_the_scored_reviews(spark, sf001):
    found = S.city_sentiment_share(spark, sf001).collect()
    reviews = R.current(spark, sf001).join(S.score_all_reviews(spark, sf001), "review_id").where("date is not null")
    cities = spark.read.parquet(f"{sf001}/businesses.parquet").where("city is not null").select("business_id", "city")
    plain = reviews.join(cities, "business_id").withColumn("rating", valid_rating("stars")).groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.avg("prediction").alias("share"), F.count("rating").alias("rated"), F.avg("rating").alias("mean")
    ).collect()
    assert {tuple(r)[:2] for r in found} == {tuple(r)[:2] for r in plain} and len(found) == len(plain)
    for mine, other in zip(sorted(found), sorted(plain)):
        assert (mine["n_scored"], mine["n_rated"]) == (other["n"], other["rated"])
        assert mine["positive_share"] == pytest.approx(other["share"]) and mine["mean_rating"] == (other["mean"] and pytest.approx(other["mean"]))


def test_pulls_of_terms_add_up_to_the_margins(spark, sf0001):
    model, _ = S.fit_sentiment(spark, sf0001)
    reviews = R.current(spark, sf0001).where(F.col("business_id").isNotNull()).persist()
    pulls = S.business_term_pulls(model, reviews).persist()
    added = {r[0]: r[1] for r in pulls.groupBy("business_id").agg(F.sum("pull")).collect()}
    margins = {r[0]: r[1] for r in S.score_reviews(model, reviews).groupBy("business_id").agg(F.sum("margin")).collect()}
    assert added == pytest.approx({k: margins[k] for k in added}, abs=1e-6)
    every = {}
    for r in pulls.collect():
        every.setdefault((r["business_id"], "up" if r["pull"] > 0 else "down"), []).append(abs(r["pull"]))
    for r in S.strongest_pulls(pulls, 5).collect():
        ranked = sorted(every[r["business_id"], r["side"]], reverse=True)
        assert r["rank"] <= 5 and abs(r["pull"]) == pytest.approx(ranked[r["rank"] - 1])
