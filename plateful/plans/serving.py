"""Serving jobs of the recommender: a fitted model kept as tables, and what is read from it.

``store_recommender`` fits the factor model once and writes it to a folder.  Each job here
takes such a folder as ``model_dir`` and reads it; without one it fits and stores a model of
its own in a new folder under the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.operators.best_matches import best_matches, unit_vector
from plateful.operators.metrics import ranking_metrics
from plateful.plans.ingest import added_reviews, parsed_exports, unusable_reason
from plateful.plans.recommender import BLOCKS, TOP_K, TRAIN_SHARE, Ratings, build_ratings, fit_als, ranked_recommendations, with_split
from plateful.plans.reviews import current
from plateful.runtime import scratch_path

LIKED = (3.0, 4.0, 5.0)


@dataclass(frozen=True)
class StoredRecommender:
    """A recommender's folder, read table by table."""

    spark: SparkSession
    path: str

    @cached_property
    def users(self) -> DataFrame:
        """``number``, ``source_id``, ``name`` and ``factors`` of the users with training ratings."""
        return self.spark.read.parquet(f"{self.path}/user_factors")

    @cached_property
    def items(self) -> DataFrame:
        """The same of the restaurants."""
        return self.spark.read.parquet(f"{self.path}/item_factors")

    @cached_property
    def ratings(self) -> DataFrame:
        """``review_id``, ``user``, ``item``, ``rating`` and ``bucket``: all ratings, of training and test."""
        return self.spark.read.parquet(f"{self.path}/ratings")

    @property
    def train(self) -> DataFrame:
        return self.ratings.where(F.col("bucket") < TRAIN_SHARE)

    @property
    def test(self) -> DataFrame:
        return self.ratings.where(F.col("bucket") >= TRAIN_SHARE)

    @cached_property
    def model(self) -> ALSModel:
        return ALSModel.load(f"{self.path}/model")


def store_recommender(spark: SparkSession, data_dir: str, path: str, blocks: int = BLOCKS) -> StoredRecommender:
    """Fits the factor model on the training ratings and writes it to ``path``, which must be new."""
    ratings = build_ratings(spark, data_dir)
    with_split(ratings.rows).select("review_id", "user", "item", "rating", "bucket").write.parquet(f"{path}/ratings")
    stored = StoredRecommender(spark, path)
    _write_model(fit_als(stored.train, blocks=blocks), ratings, path)
    return stored


def _write_model(model: ALSModel, ratings: Ratings, path: str) -> None:
    model.save(f"{path}/model")
    for name, factors, known in (
        ("user_factors", model.userFactors, ratings.users.toDF("number", "name", "source_id")),
        ("item_factors", model.itemFactors, ratings.items.toDF("number", "name", "source_id")),
    ):
        table = factors.toDF("number", "factors").join(known, "number").select("number", "source_id", "name", "factors")
        table.write.parquet(f"{path}/{name}")


def _stored(spark: SparkSession, data_dir: str, model_dir: str | None, blocks: int = BLOCKS) -> StoredRecommender:
    if model_dir:
        return StoredRecommender(spark, model_dir)
    return store_recommender(spark, data_dir, scratch_path(spark, "recommender"), blocks)


def als_factor_export(spark: SparkSession, data_dir: str, model_dir: str | None = None, blocks: int = BLOCKS) -> DataFrame:
    """The factor vectors of all users and restaurants in the model, as stored in its two factor tables."""
    stored = _stored(spark, data_dir, model_dir, blocks)
    sides = [side.select(F.lit(name).alias("side"), "*") for name, side in (("user", stored.users), ("item", stored.items))]
    return sides[0].union(sides[1])


def similar_restaurants(
    spark: SparkSession, data_dir: str, k: int = TOP_K, model_dir: str | None = None, blocks: int = BLOCKS
) -> DataFrame:
    """For every restaurant the k others whose taste factors point most nearly the same way, by cosine."""
    items = _stored(spark, data_dir, model_dir, blocks).items
    vectors = items.select(F.col("number").alias("id"), unit_vector("factors").alias("vector")).where(F.col("vector").isNotNull())
    found = best_matches(vectors.withColumn("excluded", F.array("id")), vectors, k)
    names = items.select(F.col("number").alias("item"), F.col("name").alias("business_name"))
    others = names.toDF("similar_item", "similar_name")
    return (
        found.select(F.col("id").alias("item"), "rank", F.col("match").alias("similar_item"), F.col("score").alias("similarity"))
        .join(names, "item").join(others, "similar_item")
        .select("item", "business_name", "rank", "similar_item", "similar_name", "similarity")
    )


def recommender_refresh(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None, blocks: int = BLOCKS
) -> DataFrame:
    """Refits the stored recommender with newly exported reviews and keeps the better model.

    Both models predict the stored test ratings that the stored one can score.  The one with
    the smaller error, the stored one on a tie, is written with its ratings to ``out_dir`` (by
    default a new folder under the checkpoint folder), which later jobs take as ``model_dir``.
    """
    stored = _stored(spark, data_dir, model_dir, blocks)
    out_dir = out_dir or scratch_path(spark, "refreshed-recommender")
    ratings = build_ratings(spark, data_dir)
    usable = parsed_exports(spark, data_dir).where(unusable_reason().isNull())
    new = added_reviews(usable, current(spark, data_dir).select("review_id")).join(ratings.items, "business_id").join(ratings.users, "user_id")
    new = new.select("review_id", "user", "item", F.col("stars").cast("double").alias("rating"), F.lit(0).alias("bucket")).persist()
    n_new, n_train = new.count(), stored.train.count()
    refitted = fit_als(stored.train.unionByName(new), blocks=blocks) if n_new else stored.model

    error = F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))
    scored = stored.model.transform(stored.test).persist()
    n_scored, before = scored.agg(F.count("*"), error).first()
    after = refitted.transform(scored.drop("prediction")).agg(error).first()[0]
    better = before is not None and n_new > 0 and after < before
    (stored.ratings.unionByName(new) if better else stored.ratings).write.parquet(f"{out_dir}/ratings")
    _write_model(refitted if better else stored.model, ratings, out_dir)
    return spark.createDataFrame(
        [("stored", n_train, n_scored, before, not better), ("refitted", n_train + n_new, n_scored, after, better)],
        "model string, n_train long, n_scored long, rmse double, chosen boolean",
    )


def _most_active(train: DataFrame, subject: str, n: int) -> DataFrame:
    counts = train.groupBy(subject).agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(subject).asc()).limit(n).select(subject)


def recommend_chosen_subjects(
    spark: SparkSession, data_dir: str, users: list[int] | None = None, items: list[int] | None = None, k: int = TOP_K,
    model_dir: str | None = None, blocks: int = BLOCKS,
) -> DataFrame:
    """Top k restaurants for the given users and top k users for the given restaurants, numbered as in the model.

    By default for the ten users and the ten restaurants with the most training ratings.
    Numbers that the model doesn't know give no rows.
    """
    stored = _stored(spark, data_dir, model_dir, blocks)
    model, parts = stored.model, []
    for side, other, chosen, names, other_names in (
        ("user", "item", users, stored.users, stored.items), ("item", "user", items, stored.items, stored.users),
    ):
        if chosen is None:
            subjects = _most_active(stored.train, side, 10)
        else:
            subjects = spark.createDataFrame([(int(n),) for n in set(chosen)], f"{side} int")
        recommend, factors = (model.recommendForUserSubset, model.itemFactors) if side == "user" else (model.recommendForItemSubset, model.userFactors)
        ranked = ranked_recommendations(recommend(subjects, k), factors, side, other, k)
        parts.append(
            ranked.select(F.lit(side).alias("side"), F.col(side).alias("subject"), "rank", F.col(other).alias("recommended"), "score")
            .join(names.select(F.col("number").alias("subject"), F.col("name").alias("subject_name")), "subject")
            .join(other_names.select(F.col("number").alias("recommended"), F.col("name").alias("recommended_name")), "recommended")
            .select("side", "subject", "subject_name", "rank", "recommended", "recommended_name", "score")
        )
    return parts[0].union(parts[1])


def recommendation_ranking_quality(
    spark: SparkSession, data_dir: str, k: int = TOP_K, model_dir: str | None = None, blocks: int = BLOCKS
) -> DataFrame:
    """How many of the restaurants that users came to like are in the model's top k, and in a list by popularity.

    Restaurants a user has rated in training are left out of both lists.  Only users with a
    training rating and a liked restaurant among the others count.
    """
    stored = _stored(spark, data_dir, model_dir, blocks)
    pairs = stored.train.select("user", "item").distinct()
    liked = stored.test.where(F.col("rating").isin(*LIKED)).select("user", "item").distinct()
    relevant = (
        liked.join(stored.users.select(F.col("number").alias("user")), "user", "left_semi")
        .join(stored.items.select(F.col("number").alias("item")), "item", "left_semi")
        .join(pairs, ["user", "item"], "left_anti")
    ).persist()
    rated = pairs.join(relevant, "user", "left_semi").groupBy(F.col("user").alias("number")).agg(F.collect_list("item").alias("excluded"))
    queries = stored.users.join(rated, "number").select(F.col("number").alias("id"), F.col("factors").alias("vector"), "excluded").persist()
    counts = stored.train.groupBy(F.col("item").alias("id")).agg(F.array(F.count("*").cast("double")).alias("vector"))
    results = []
    for asked, candidates in (
        (queries, stored.items.select(F.col("number").alias("id"), F.col("factors").alias("vector"))),
        (queries.withColumn("vector", F.array(F.lit(1.0))), counts),
    ):
        lists = best_matches(asked, candidates, k).select(F.col("id").alias("user"), F.col("match").alias("item"), "rank")
        results.append(ranking_metrics(lists, relevant, "user", "item", k))
    popular = results[1].select(*[F.col(c).alias(f"popular_{c}") for c in ("precision", "recall", "ndcg")])
    row = {**results[0].first().asDict(), **popular.first().asDict()}
    return spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {'long' if c == 'n_users' else 'double'}" for c in row))
