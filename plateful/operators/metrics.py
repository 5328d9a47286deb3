"""Model quality metrics as single-pass aggregates.

Regression: RMSE and R squared.  Binary classification: confusion counts,
class-weighted F1, and the ROC and precision-recall areas of hard 0/1
predictions, which reduce to closed forms of the confusion counts:

* ROC area = (TPR + TNR) / 2
* PR area  = R * P + (1 - R) * (P + prevalence) / 2, or the prevalence when
  nothing is predicted positive.

Areas over a continuous score use Spark ML's exact (unbinned) evaluator.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    df: DataFrame, label: str = "rating", prediction: str = "prediction", baseline: str | None = None
) -> DataFrame:
    """One row: ``n_scored``, ``rmse``, ``r2`` (null when the labels are
    constant) and, given a ``baseline`` prediction column, ``baseline_rmse``."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    sums = [
        F.count(F.lit(1)).alias("n_scored"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    ]
    if baseline:
        b = F.col(baseline).cast("double")
        sums.append(F.sqrt(F.avg((y - b) * (y - b))).alias("baseline_rmse"))
    agg = df.agg(*sums)
    return agg.select(
        "n_scored",
        F.sqrt(F.col("sse") / F.col("n_scored")).alias("rmse"),
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
        *(["baseline_rmse"] if baseline else []),
    )


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of ``tp``, ``fp``, ``fn``, ``tn`` with class 1 positive."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a.cast("double") / b)


def weighted_f1(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    n = tp + fp + fn + tn
    f1_pos = F.coalesce(_ratio(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    f1_neg = F.coalesce(_ratio(2 * tn, 2 * tn + fn + fp), F.lit(0.0))
    return ((tp + fn) * f1_pos + (tn + fp) * f1_neg) / n


def roc_area_hard(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    tpr = F.coalesce(_ratio(tp, tp + fn), F.lit(0.0))
    tnr = F.coalesce(_ratio(tn, tn + fp), F.lit(0.0))
    return (tpr + tnr) / 2


def pr_area_hard(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    prevalence = (tp + fn).cast("double") / (tp + fp + fn + tn)
    recall = F.coalesce(_ratio(tp, tp + fn), F.lit(0.0))
    precision = _ratio(tp, tp + fp)
    return F.when(tp + fp == 0, prevalence).otherwise(
        recall * precision + (1 - recall) * (precision + prevalence) / 2
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: confusion counts, ``weighted_f1``, ``area_under_roc``, ``area_under_pr``."""
    c = confusion_counts(df, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        "tp", "fp", "fn", "tn",
        weighted_f1(tp, fp, fn, tn).alias("weighted_f1"),
        roc_area_hard(tp, fp, fn, tn).alias("area_under_roc"),
        pr_area_hard(tp, fp, fn, tn).alias("area_under_pr"),
    )


def score_areas(df: DataFrame, label: str = "label", score: str = "margin") -> tuple[float, float]:
    """Exact ROC and PR areas of a continuous score (ties count one half)."""
    data = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    roc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(data)
    pr = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderPR", numBins=0
    ).evaluate(data)
    return float(roc), float(pr)


def ranking_metrics(lists: DataFrame, relevant: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """One row: ``n_users`` and the mean ``precision``, ``recall`` and ``ndcg`` of lists of up to k items.

    ``lists`` has ``rank`` from 1 for each user and item; ``relevant`` the pairs to find, each
    once.  Users without a relevant item don't count; the means are null when none counts.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    ideal = F.aggregate(F.sequence(F.lit(1), F.least("n_relevant", F.lit(k))), F.lit(0.0), lambda total, rank: total + 1 / F.log2(rank + 1))
    users = relevant.join(lists.select(user, item, "rank"), [user, item], "left").groupBy(user).agg(
        F.count("*").alias("n_relevant"), F.count("rank").alias("hits"), F.coalesce(F.sum(gain), F.lit(0.0)).alias("gained")
    )
    return users.agg(
        F.count("*").alias("n_users"),
        F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("n_relevant")).alias("recall"),
        F.avg(F.col("gained") / ideal).alias("ndcg"),
    )
