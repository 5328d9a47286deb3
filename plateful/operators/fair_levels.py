"""Levels of rated items, corrected for how generous or harsh their raters are.

Every rater and every item gets a number, so that the overall mean plus both
numbers comes as near as possible to all ratings, with a penalty on large
numbers.  The raters' numbers follow from the items', which leaves one linear
system over the items.  Conjugate gradients solve it: each step sends one number
per item to the raters and back, as two joins with sums, so no step gathers a
rater's or an item's ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateful.runtime import checkpoint_dir

PENALTY = 5.0
_CLOSE_ENOUGH = 1e-18


def fair_levels(ratings: DataFrame, rater: str, item: str, rating: str, penalty: float = PENALTY, max_steps: int = 200) -> DataFrame:
    """``item``, ``n_ratings``, ``mean_rating``, ``reviewer_level`` and ``fair_rating`` of every rated item.

    Minimises the squared errors of all ratings plus ``penalty`` times the
    squares of all numbers.  ``reviewer_level`` is what the item's raters give
    on average to an ordinary item.  Repeated ratings all count; rows with a
    null rater, item or rating are left out.
    """
    checkpoint_dir(ratings.sparkSession)
    pairs = (
        ratings.select(F.col(rater).alias("rater"), F.col(item).alias("item"), F.col(rating).cast("double").alias("rating")).dropna()
        .groupBy("rater", "item").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).checkpoint()
    )
    overall = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    above = F.col("total") - overall * F.col("n")
    raters = pairs.groupBy("rater").agg((F.sum("n") + penalty).alias("weight"), F.sum(above).alias("above"))
    # share: how strongly an item's number moves the rater's; alone: the rater's number if all items were ordinary.
    edges = pairs.join(raters.withColumnRenamed("above", "sum_above"), "rater").select(
        "rater", "item", "n", "total", (F.col("n") / F.col("weight")).alias("share"), (F.col("sum_above") / F.col("weight")).alias("alone")
    ).checkpoint()

    state = edges.groupBy("item").agg((F.sum("n") + penalty).alias("weight"), F.sum(above - F.col("n") * F.col("alone")).alias("left"))
    state = state.select("item", "weight", F.lit(0.0).alias("level"), "left", (F.col("left") / F.col("weight")).alias("way"))
    for _ in range(max_steps):
        sent = edges.join(state.select("item", "way"), "item").groupBy("rater").agg(F.sum(F.col("share") * F.col("way")).alias("sent"))
        back = edges.join(sent, "rater").groupBy("item").agg(F.sum(F.col("n") * F.col("sent")).alias("back"))
        state = state.join(back, "item").withColumn("pull", F.col("weight") * F.col("way") - F.col("back")).drop("back").checkpoint()
        sums = state.agg(
            F.sum(F.col("way") * F.col("pull")).alias("curve"),
            *(F.sum(F.col(a) * F.col(b) / F.col("weight")).alias(a + b) for a, b in [("left", "left"), ("left", "pull"), ("pull", "pull")]),
        ).first()
        if not sums["leftleft"] or sums["leftleft"] < _CLOSE_ENOUGH:
            break
        step = sums["leftleft"] / sums["curve"]
        remains = max(0.0, sums["leftleft"] - 2 * step * sums["leftpull"] + step * step * sums["pullpull"])
        left = F.col("left") - step * F.col("pull")
        state = state.select(
            "item", "weight", (F.col("level") + step * F.col("way")).alias("level"), left.alias("left"),
            (left / F.col("weight") + remains / sums["leftleft"] * F.col("way")).alias("way"),
        )

    numbers = edges.join(state.select("item", "level"), "item").groupBy("rater").agg(
        (F.max("alone") - F.sum(F.col("share") * F.col("level"))).alias("number")
    )
    n = F.col("n_ratings")
    return (
        edges.join(numbers, "rater").groupBy("item").agg(
            F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"),
            (overall + F.sum(F.col("n") * F.col("number")) / F.sum("n")).alias("reviewer_level"),
        )
        .withColumn("fair_rating", overall + n * (F.col("mean_rating") - F.col("reviewer_level")) / (n + penalty))
        .withColumnRenamed("item", item)
    )
