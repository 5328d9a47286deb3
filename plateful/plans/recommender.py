"""Recommender jobs: rating table, reproducible split, explicit-feedback ALS,
evaluation, grid search and top-k recommendations both ways.

Jobs that fit a model take ``blocks``, the number of blocks of its factor matrices.

Ratings are keyed by review_id and split by a hash of it, so train and test
never depend on partitioning.  Every ALS fit is seeded.  Recommendations use
Spark ML's blocked top-k over the factor matrices instead of scoring every
user-item pair in a join.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.functions.reviews import split_bucket
from plateful.operators import metrics as M
from plateful.operators.dense_ids import dense_ids
from plateful.operators.scope import DEFAULT_CATEGORY, DEFAULT_CITY, scope_businesses
from plateful.plans.reviews import CURRENT_VALID_SQL, SCOPED_BUSINESSES_SQL, current_valid
from plateful.sources import tables

SPLIT_SEED = 1
TRAIN_SHARE = 80
FIT_SHARE = 60
ALS_SEED = 1
RANK = 10
REG = 0.3
MAX_ITER = 10
GRID_RANKS = (10, 20)
GRID_REGS = (0.01, 0.3, 0.8)
TOP_K = 10
GRID_PARALLELISM = 3
# Blocks of the factor matrices.  They decide the random start, so the number is fixed:
# a model never depends on the cluster.  Raise it for more parallel solves.
BLOCKS = 10


@dataclass
class Ratings:
    """The rating table with the user and item dictionaries it was built from."""

    rows: DataFrame  # review_id, user, item, business_name, user_name, rating
    users: DataFrame  # user, user_name, user_id
    items: DataFrame  # item, business_name, business_id


def build_ratings(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> Ratings:
    """Current validly rated reviews of scoped businesses by known users, with
    dense item numbers (scoped businesses by id) and user numbers (all
    reviewers by id)."""
    scoped = scope_businesses(tables.businesses(spark, data_dir), category, city).select("business_id", "name")
    items = dense_ids(scoped, "business_id", "item").select(
        "business_id", F.col("name").alias("business_name"), "item"
    )
    users = dense_ids(tables.reviewers(spark, data_dir).select("user_id", "name"), "user_id", "user").select(
        "user_id", F.col("name").alias("user_name"), "user"
    )
    rated = current_valid(spark, data_dir, ["user_id", "business_id", "stars"]).select(
        "review_id", "user_id", "business_id", "rating"
    )
    rows = rated.join(items, "business_id").join(users, "user_id").select(
        "review_id", "user", "item", "business_name", "user_name", "rating"
    )
    return Ratings(rows, users.select("user", "user_name", "user_id"), items.select("item", "business_name", "business_id"))


def with_split(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``bucket`` (0-99, from md5 of '<seed>:<review_id>')."""
    return rows.withColumn("bucket", split_bucket("review_id", seed))


def als(
    rank: int = RANK, reg: float = REG, max_iter: int = MAX_ITER, seed: int = ALS_SEED, blocks: int = BLOCKS
) -> ALS:
    """Explicit-feedback, non-negative ALS; unseen users and items are dropped
    when scoring.

    Other ``blocks`` give another random start, and so another model.
    """
    return ALS(
        rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
        nonnegative=True, coldStartStrategy="drop", seed=seed,
        numUserBlocks=blocks, numItemBlocks=blocks,
    )


def fit_als(
    train: DataFrame, rank: int = RANK, reg: float = REG, max_iter: int = MAX_ITER, blocks: int = BLOCKS
) -> ALSModel:
    """Fits ALS to the training ratings."""
    return als(rank, reg, max_iter, blocks=blocks).fit(train)


def _split_ratings(spark: SparkSession, data_dir: str) -> tuple[Ratings, DataFrame, DataFrame]:
    ratings = build_ratings(spark, data_dir)
    rows = with_split(ratings.rows).persist()
    return ratings, rows.where(F.col("bucket") < TRAIN_SHARE), rows.where(F.col("bucket") >= TRAIN_SHARE)


def fit_default(
    spark: SparkSession, data_dir: str, blocks: int = BLOCKS
) -> tuple[Ratings, DataFrame, DataFrame, ALSModel]:
    ratings, train, test = _split_ratings(spark, data_dir)
    return ratings, train, test, fit_als(train, blocks=blocks)


# ---------------------------------------------------------------------------
# Jobs.

REVIEW_RATINGS_SQL = f"""
WITH items AS (SELECT business_id, name AS business_name, row_number() OVER (ORDER BY business_id) AS item
               FROM ({SCOPED_BUSINESSES_SQL})),
users AS (SELECT user_id, name AS user_name, row_number() OVER (ORDER BY user_id) AS "user" FROM reviewers)
SELECT r.review_id, CAST(u."user" AS INTEGER) AS "user", CAST(i.item AS INTEGER) AS item, i.business_name, u.user_name, r.rating
FROM ({CURRENT_VALID_SQL}) r JOIN items i ON r.business_id = i.business_id JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL
"""


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's rating table: dense user and item numbers, names, rating."""
    return build_ratings(spark, data_dir).rows


TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id, b AS bucket, CASE WHEN b < 80 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT review_id, CAST(('0x' || substr(md5('1:' || review_id), 1, 8))::UBIGINT % 100 AS INTEGER) AS b
  FROM ({REVIEW_RATINGS_SQL}))
"""


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Reproducible 80/20 split of rating rows by a hash of review_id."""
    rows = with_split(build_ratings(spark, data_dir).rows, seed)
    return rows.select(
        "review_id", "bucket", F.when(F.col("bucket") < train_share, "train").otherwise("test").alias("split")
    )


def als_holdout_predictions(spark: SparkSession, data_dir: str, blocks: int = BLOCKS) -> DataFrame:
    """ALS (rank 10, 10 iterations, reg 0.3) fitted on train; every held-out
    rating whose user and item were seen in training, with its prediction."""
    _, _, test, model = fit_default(spark, data_dir, blocks)
    return model.transform(test).select("review_id", "user", "item", "rating", "prediction")


def als_metrics(spark: SparkSession, data_dir: str, blocks: int = BLOCKS) -> DataFrame:
    """Hold-out RMSE and R squared of ALS, beside a global-mean baseline."""
    _, train, test, model = fit_default(spark, data_dir, blocks)
    train_mean = train.agg(F.avg("rating").alias("m")).first()["m"]
    scored = model.transform(test).withColumn("baseline", F.lit(train_mean).cast("double"))
    return M.regression_metrics(scored, "rating", "prediction", baseline="baseline")


def ranked_recommendations(recs: DataFrame, factors: DataFrame, subject: str, other: str, k: int) -> DataFrame:
    """Explodes Spark ML's recommendation arrays and ranks them (score
    descending, then the other id ascending).

    Spark ML keeps any k of equal scores.  ``factors`` brings back those it cut:
    the k lowest ids with the same factors as a listed one score the same.
    """
    flat = recs.select(subject, F.explode("recommendations").alias("r")).select(
        subject, F.col(f"r.{other}").alias(other), F.col("r.rating").alias("score")
    )
    alike = Window.partitionBy("features").orderBy("id")
    lowest = factors.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k).select("features", F.col("id").alias("twin"))
    twins = factors.join(lowest, "features").select(F.col("id").alias(other), "twin")
    flat = flat.join(twins, other).select(subject, F.col("twin").alias(other), "score").union(flat.select(subject, other, "score"))
    flat = flat.groupBy(subject, other).agg(F.max("score").alias("score"))
    w = Window.partitionBy(subject).orderBy(F.col("score").desc(), F.col(other).asc())
    return flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def user_recommendations(model: ALSModel, ratings: Ratings, k: int = TOP_K) -> DataFrame:
    recs = ranked_recommendations(model.recommendForAllUsers(k), model.itemFactors, "user", "item", k)
    return recs.join(ratings.users, "user").join(ratings.items, "item").select(
        "user", "user_name", "rank", "item", "business_name", "score"
    )


def item_recommendations(model: ALSModel, ratings: Ratings, k: int = TOP_K) -> DataFrame:
    recs = ranked_recommendations(model.recommendForAllItems(k), model.userFactors, "item", "user", k)
    return recs.join(ratings.items, "item").join(ratings.users, "user").select(
        "item", "business_name", "rank", "user", "user_name", "score"
    )


def recommend_items(spark: SparkSession, data_dir: str, k: int = TOP_K, blocks: int = BLOCKS) -> DataFrame:
    """Top k restaurants for every user with a training rating."""
    ratings, _, _, model = fit_default(spark, data_dir, blocks)
    return user_recommendations(model, ratings, k)


def recommend_users(spark: SparkSession, data_dir: str, k: int = TOP_K, blocks: int = BLOCKS) -> DataFrame:
    """Top k users for every restaurant with a training rating."""
    ratings, _, _, model = fit_default(spark, data_dir, blocks)
    return item_recommendations(model, ratings, k)


def grid_search(
    fit_rows: DataFrame, validation: DataFrame, ranks=GRID_RANKS, regs=GRID_REGS, max_iter: int = MAX_ITER,
    parallelism: int = GRID_PARALLELISM, blocks: int = BLOCKS,
) -> list[tuple[int, float, float | None]]:
    """Validation RMSE of every (rank, reg) point, in grid order.

    The fits are independent Spark jobs and run ``parallelism`` at a time.
    """
    points = [(int(rank), float(reg)) for rank in ranks for reg in regs]

    def score(point: tuple[int, float]) -> tuple[int, float, float | None]:
        model = als(point[0], point[1], max_iter, blocks=blocks).fit(fit_rows)
        row = M.regression_metrics(model.transform(validation), "rating", "prediction").first()
        return point[0], point[1], row["rmse"]

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(points)))) as pool:
        return list(pool.map(score, points))


def best_point(points: list[tuple[int, float, float | None]]) -> tuple[int, float]:
    """The least RMSE; ties go to the first point in grid order."""
    scored = [p for p in points if p[2] is not None]
    best = min(scored, key=lambda p: p[2]) if scored else points[0]
    return best[0], best[1]


def _grid(spark: SparkSession, data_dir: str, blocks: int):
    ratings = build_ratings(spark, data_dir)
    rows = with_split(ratings.rows).persist()
    fit_rows = rows.where(F.col("bucket") < FIT_SHARE)
    validation = rows.where((F.col("bucket") >= FIT_SHARE) & (F.col("bucket") < TRAIN_SHARE))
    return ratings, rows, grid_search(fit_rows, validation, blocks=blocks)


def als_grid_search(spark: SparkSession, data_dir: str, blocks: int = BLOCKS) -> DataFrame:
    """Validation RMSE over rank x regularisation, on a validation split kept
    apart from the test rows, with the best point marked."""
    _, _, points = _grid(spark, data_dir, blocks)
    best = best_point(points)
    return spark.createDataFrame(
        [(r, g, e, (r, g) == best) for r, g, e in points],
        "rank int, reg_param double, validation_rmse double, is_best boolean",
    )


def tuned_recommend_items(spark: SparkSession, data_dir: str, k: int = TOP_K, blocks: int = BLOCKS) -> DataFrame:
    """Top k restaurants per user from the grid's best model, refitted on all
    training rows."""
    ratings, rows, points = _grid(spark, data_dir, blocks)
    rank, reg = best_point(points)
    model = fit_als(rows.where(F.col("bucket") < TRAIN_SHARE), rank, reg, blocks=blocks)
    recs = user_recommendations(model, ratings, k)
    return recs.select(
        "user", "rank", "item", "business_name", "score",
        F.lit(rank).alias("model_rank"), F.lit(float(reg)).alias("model_reg"),
    )


BASELINE_REGRESSION_METRICS_SQL = f"""
WITH s AS (SELECT r.*, CAST(('0x' || substr(md5('1:' || review_id), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket
           FROM ({REVIEW_RATINGS_SQL}) r),
m AS (SELECT item, avg(rating) AS p FROM s WHERE bucket < 80 GROUP BY item),
t AS (SELECT s.rating, m.p FROM s JOIN m USING (item) WHERE s.bucket >= 80)
SELECT count(*) AS n_scored, sqrt(avg((rating - p) * (rating - p))) AS rmse,
       CASE WHEN sum((rating - (SELECT avg(rating) FROM t)) ^ 2) > 0
            THEN 1 - sum((rating - p) ^ 2) / sum((rating - (SELECT avg(rating) FROM t)) ^ 2) END AS r2
FROM t
"""


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R squared of predicting each held-out rating by its
    restaurant's mean training rating."""
    _, train, test = _split_ratings(spark, data_dir)
    means = train.groupBy("item").agg(F.avg("rating").alias("prediction"))
    return M.regression_metrics(test.join(means, "item"), "rating", "prediction")


COLD_START_REPORT_SQL = f"""
WITH s AS (SELECT r.*, CAST(('0x' || substr(md5('1:' || review_id), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket
           FROM ({REVIEW_RATINGS_SQL}) r),
tu AS (SELECT DISTINCT "user" FROM s WHERE bucket < 80),
ti AS (SELECT DISTINCT item FROM s WHERE bucket < 80)
SELECT review_id, "user", item, "user" NOT IN (SELECT "user" FROM tu) AS cold_user,
       item NOT IN (SELECT item FROM ti) AS cold_item
FROM s WHERE bucket >= 80 AND ("user" NOT IN (SELECT "user" FROM tu) OR item NOT IN (SELECT item FROM ti))
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings whose user or restaurant never appears in training."""
    _, train, test = _split_ratings(spark, data_dir)
    seen_users = train.select("user").distinct().withColumn("_seen_user", F.lit(True))
    seen_items = train.select("item").distinct().withColumn("_seen_item", F.lit(True))
    flagged = test.join(seen_users, "user", "left").join(seen_items, "item", "left").select(
        "review_id", "user", "item",
        F.col("_seen_user").isNull().alias("cold_user"),
        F.col("_seen_item").isNull().alias("cold_item"),
    )
    return flagged.where(F.col("cold_user") | F.col("cold_item"))


USER_TOP_RATED_SQL = f"""
WITH p AS (
  SELECT r.user_id, r.business_id, b.name, avg(r.rating) AS mean_rating
  FROM ({CURRENT_VALID_SQL}) r JOIN businesses b ON r.business_id = b.business_id
  WHERE r.rating IS NOT NULL AND r.user_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, business_id) AS INTEGER) AS rank FROM p)
SELECT k.user_id, u.name AS user_name,
       list({{'rank': rank, 'business_id': business_id, 'name': k.name, 'mean_rating': mean_rating}} ORDER BY rank) AS top
FROM k LEFT JOIN reviewers u ON k.user_id = u.user_id
WHERE rank <= 5 GROUP BY k.user_id, u.name
"""


def user_top_rated(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each user's k best-rated businesses by their own mean rating, packed as
    a ranked list of (rank, business_id, name, mean_rating)."""
    pairs = (
        current_valid(spark, data_dir, ["user_id", "business_id", "stars"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "business_id")
        .agg(F.avg("rating").alias("mean_rating"))
        .join(tables.businesses(spark, data_dir).select("business_id", "name"), "business_id")
    )
    w = Window.partitionBy("user_id").orderBy(F.col("mean_rating").desc(), F.col("business_id").asc())
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    packed = top.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "business_id", "name", "mean_rating"))).alias("top")
    )
    names = tables.reviewers(spark, data_dir).select("user_id", F.col("name").alias("user_name"))
    return packed.join(names, "user_id", "left").select("user_id", "user_name", "top")


def recommender_job(spark: SparkSession, data_dir: str, k: int = TOP_K, blocks: int = BLOCKS) -> DataFrame:
    """The whole recommender run: the tuned model's top k restaurants for every
    user and top k users for every restaurant, both with names.

    ``direction`` tells the two lists apart (``user_to_restaurant``,
    ``restaurant_to_user``).  Every row also carries the grid's best rank and
    regularisation, and the hold-out error of the model refitted with them.
    """
    ratings, rows, points = _grid(spark, data_dir, blocks)
    best_rank, best_reg = best_point(points)
    model = fit_als(rows.where(F.col("bucket") < TRAIN_SHARE), best_rank, best_reg, blocks=blocks)
    test = rows.where(F.col("bucket") >= TRAIN_SHARE)
    quality = M.regression_metrics(model.transform(test), "rating", "prediction").first()
    columns = ["direction", "subject", "subject_name", "rank", "recommended", "recommended_name", "score"]
    for_users = user_recommendations(model, ratings, k).select(
        F.lit("user_to_restaurant"), "user", "user_name", "rank", "item", "business_name", "score"
    )
    for_items = item_recommendations(model, ratings, k).select(
        F.lit("restaurant_to_user"), "item", "business_name", "rank", "user", "user_name", "score"
    )
    return for_users.toDF(*columns).union(for_items.toDF(*columns)).select(
        *columns, F.lit(best_rank).alias("model_rank"), F.lit(float(best_reg)).alias("model_reg"),
        F.lit(quality["rmse"]).cast("double").alias("test_rmse"), F.lit(quality["r2"]).cast("double").alias("test_r2"),
    )
