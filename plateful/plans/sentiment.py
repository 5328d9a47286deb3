"""Sentiment classifier jobs: a linear SVM over TF-IDF of phrase-merged text.

Documents are split 80/20 by a hash of their review_id; vocabulary, document
frequencies and the classifier are fitted on the training documents only, so
no test text leaks into the features.  The fitted pipeline then scores the
held-out documents, or every current review with text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.functions.reviews import sentiment_label, split_bucket, valid_rating
from plateful.operators import metrics as M
from plateful.operators import text_features as TF
from plateful.operators.partitioning import for_iterative_fit
from plateful.operators.scope import DEFAULT_CATEGORY, DEFAULT_CITY
from plateful.plans.reviews import current, restaurant_review_rows, RESTAURANT_REVIEWS_SQL
from plateful.plans.text import labelled_review_table, merged_documents
from plateful.sources import tables

SPLIT_SEED = 42
TRAIN_SHARE = 80
SVM_ITERATIONS = 50
SVM_REG = 0.01
TOP_TERMS = 25
# Training documents per task of the SVM's iterations.
DOCS_PER_TASK = 50_000
FOLDS = 5
FITS_AT_ONCE = 3


@dataclass
class SentimentModel:
    """A fitted sentiment pipeline with the phrases its text preparation merges."""

    pipeline: PipelineModel
    phrases: list[str]

    @property
    def vocabulary(self) -> list[str]:
        return list(self.pipeline.stages[0].vocabulary)

    @property
    def weights(self) -> list[float]:
        return [float(w) for w in self.pipeline.stages[-1].coefficients.toArray()]

    def score(self, docs: DataFrame, terms_col: str = "terms") -> DataFrame:
        """Adds ``margin`` and ``prediction`` (1 when the margin is above 0)."""
        scored = self.pipeline.transform(docs.withColumnRenamed(terms_col, "terms") if terms_col != "terms" else docs)
        margin = vector_to_array("rawPrediction")[1]
        return scored.withColumn("margin", margin).withColumn("prediction", (F.col("margin") > 0).cast("int"))


def classifier_pipeline(vocab_size: int = TF.DEFAULT_VOCAB_SIZE, vocabulary: list[str] | None = None) -> Pipeline:
    """Term counts, smoothed IDF and a hinge-loss linear SVM (L2 0.01, 50
    iterations, no intercept, unscaled features).

    Given a ``vocabulary`` the term counter is fixed to it; otherwise it is
    learned by Spark ML's ``CountVectorizer``.
    """
    counter = (
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="tf")
        if vocabulary is not None
        else CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=vocab_size, minDF=1.0)
    )
    return Pipeline(
        stages=[
            counter,
            IDF(inputCol="tf", outputCol="features"),
            LinearSVC(
                featuresCol="features", labelCol="label", maxIter=SVM_ITERATIONS, regParam=SVM_REG,
                fitIntercept=False, standardization=False,
            ),
        ]
    )


def split_documents(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE
) -> tuple[DataFrame, list[str]]:
    """Phrase-merged labelled documents with a ``split`` column (train/test)."""
    docs, phrases = merged_documents(spark, data_dir)
    docs = docs.withColumn(
        "split", F.when(split_bucket("review_id", seed) < train_share, "train").otherwise("test")
    )
    return docs, phrases


def fit_classifier(train: DataFrame, phrases: list[str], vocab_size: int = TF.DEFAULT_VOCAB_SIZE) -> SentimentModel:
    """Fits vocabulary, document frequencies and classifier to documents with ``terms`` and ``label``."""
    train = for_iterative_fit(train, DOCS_PER_TASK)
    vocab = TF.vocabulary_terms(TF.vocabulary(TF.term_counts(train), vocab_size))
    return SentimentModel(classifier_pipeline(vocab_size, vocab).fit(train), phrases)


def fit_sentiment(spark: SparkSession, data_dir: str, vocab_size: int = TF.DEFAULT_VOCAB_SIZE) -> tuple[SentimentModel, DataFrame]:
    """Fits the classifier on the training documents; returns it and the documents."""
    docs, phrases = split_documents(spark, data_dir)
    docs = docs.withColumn("label", F.col("label").cast("double")).persist()
    return fit_classifier(docs.where(F.col("split") == "train"), phrases, vocab_size), docs


def sentiment_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and 0/1 prediction of every held-out document."""
    model, docs = fit_sentiment(spark, data_dir)
    scored = model.score(docs.where(F.col("split") == "test"))
    return scored.select("review_id", F.col("label").cast("int").alias("label"), "margin", "prediction")


def prediction_metrics(predictions: DataFrame) -> DataFrame:
    """One row of held-out quality: F1 and ROC/PR areas, hard and by margin."""
    spark = predictions.sparkSession
    hard = M.classification_metrics(predictions, "label", "prediction").first()
    roc_margin, pr_margin = M.score_areas(predictions, "label", "margin")
    n = hard["tp"] + hard["fp"] + hard["fn"] + hard["tn"]
    return spark.createDataFrame(
        [(int(n), hard["weighted_f1"], hard["area_under_roc"], hard["area_under_pr"], roc_margin, pr_margin)],
        "n_test bigint, weighted_f1 double, roc_hard double, pr_hard double, roc_margin double, pr_margin double",
    )


def sentiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 and ROC / PR areas of the sentiment classifier."""
    return prediction_metrics(sentiment_test_predictions(spark, data_dir).persist())


def term_weight_table(model: SentimentModel, k: int = TOP_TERMS) -> DataFrame:
    """The k most negative and k most positive vocabulary terms by weight."""
    spark = SparkSession.getActiveSession()
    weights = spark.createDataFrame(list(zip(model.vocabulary, model.weights)), "term string, weight double")
    neg_order = [F.col("weight").asc(), F.col("term").asc()]
    pos_order = [F.col("weight").desc(), F.col("term").asc()]
    neg = weights.orderBy(*neg_order).limit(k).select(
        F.lit("negative").alias("side"), F.row_number().over(Window.orderBy(*neg_order)).alias("rank"), "term", "weight"
    )
    pos = weights.orderBy(*pos_order).limit(k).select(
        F.lit("positive").alias("side"), F.row_number().over(Window.orderBy(*pos_order)).alias("rank"), "term", "weight"
    )
    return neg.unionByName(pos)


def top_weighted_terms(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The terms pushing hardest toward negative and toward positive reviews."""
    model, _ = fit_sentiment(spark, data_dir)
    return term_weight_table(model, k)


def phrase_weight_table(model: SentimentModel) -> DataFrame:
    """Each merged trigram phrase in rank order, its token and the
    classifier's weight for it (null when the token is not in the
    vocabulary).  Both sides are bounded: the phrases by their top-k, the
    weights by the vocabulary size."""
    spark = SparkSession.getActiveSession()
    phrases = spark.createDataFrame(
        [(rank, p, p.replace(" ", "_")) for rank, p in enumerate(model.phrases, start=1)],
        "phrase_rank int, phrase string, token string",
    )
    weights = spark.createDataFrame(list(zip(model.vocabulary, model.weights)), "token string, weight double")
    return phrases.join(weights, "token", "left").select(
        "phrase_rank", "phrase", "token", F.col("weight").isNotNull().alias("in_vocabulary"), "weight"
    )


def phrase_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each merged phrase pushes a review toward positive or
    negative: shows what the phrase-merging step adds to the classifier."""
    model, _ = fit_sentiment(spark, data_dir)
    return phrase_weight_table(model)


def score_reviews(model: SentimentModel, reviews: DataFrame) -> DataFrame:
    """Scores reviews with text, prepared exactly as the training text."""
    docs = reviews.where(F.col("text").isNotNull()).withColumn(
        "terms", TF.document_terms("text", model.phrases, cleaned=False)
    )
    return model.score(docs)


def score_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained classifier applied to every current review with text."""
    model, _ = fit_sentiment(spark, data_dir)
    return score_reviews(model, current(spark, data_dir)).select("review_id", "margin", "prediction")


def business_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: share of its reviews read as positive, beside its ratings."""
    model, _ = fit_sentiment(spark, data_dir)
    scored = score_reviews(model, current(spark, data_dir)).where(F.col("business_id").isNotNull())
    rating = valid_rating("stars")
    return scored.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.col("prediction").cast("double")).alias("positive_share"),
        F.count(rating).alias("n_rated"),
        F.avg(rating).alias("mean_rating"),
    )


def city_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month written: share of reviews read as positive, beside the mean rating.

    Cities count as stored; reviews without a date, or of a business without a city, are left out.
    """
    model, _ = fit_sentiment(spark, data_dir)
    scored = score_reviews(model, current(spark, data_dir)).where(F.col("date").isNotNull())
    month, rating = F.trunc("date", "month"), valid_rating("stars")
    # Grouped before the join, so a business with very many reviews brings one row a month.
    sums = scored.groupBy("business_id", month.alias("month")).agg(
        F.count("*").alias("n"), F.sum("prediction").alias("positive"), F.count(rating).alias("rated"), F.sum(rating).alias("stars")
    )
    cities = tables.businesses(spark, data_dir).where(F.col("city").isNotNull()).select("business_id", "city")
    return sums.join(cities, "business_id").groupBy("city", "month").agg(
        F.sum("n").alias("n_scored"), (F.sum("positive") / F.sum("n")).alias("positive_share"),
        F.sum("rated").alias("n_rated"), F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
    )


def business_term_pulls(model: SentimentModel, reviews: DataFrame) -> DataFrame:
    """How far each vocabulary term moves the summed margins of each business's reviews.

    ``amount`` is the term's TF-IDF over all of the business's reviews with text, ``pull`` that
    times the term's ``weight``; a business's pulls add up to its reviews' margins.  Uses are
    added up before the shuffle, so no business brings more rows than the vocabulary has terms.
    """
    counter, idf = model.pipeline.stages[:2]
    known = reviews.sparkSession.createDataFrame(
        list(zip(counter.vocabulary, (float(x) for x in idf.idf.toArray()), model.weights)), "term string, idf double, weight double"
    )
    terms = F.explode(TF.document_terms("text", model.phrases, cleaned=False)).alias("term")
    used = reviews.where(F.col("text").isNotNull() & F.col("business_id").isNotNull()).select("business_id", terms)
    counts = used.join(F.broadcast(known), "term").groupBy("business_id", "term", "idf", "weight").agg(F.count("*").alias("n"))
    amount = F.col("n") * F.col("idf")
    return counts.select("business_id", "term", "weight", amount.alias("amount"), (F.col("weight") * amount).alias("pull"))


def strongest_pulls(pulls: DataFrame, k: int) -> DataFrame:
    """The k terms of each business that raise its scores most (``side`` up) and the k that lower them most (down)."""
    side = F.when(F.col("pull") > 0, "up").when(F.col("pull") < 0, "down")
    order = Window.partitionBy("business_id", "side").orderBy(F.abs("pull").desc(), F.col("term").asc())
    sided = pulls.withColumn("side", side).where(F.col("side").isNotNull())
    return sided.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def business_sentiment_drivers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Why each business's reviews read well or badly: the terms that move its sentiment scores most."""
    model, _ = fit_sentiment(spark, data_dir)
    top = strongest_pulls(business_term_pulls(model, current(spark, data_dir)), k)
    names = tables.businesses(spark, data_dir).select("business_id", "name")
    return top.join(names, "business_id").select("business_id", "name", "side", "rank", "term", "weight", "amount", "pull")


def out_of_fold_scores(docs: DataFrame, phrases: list[str], folds: int = FOLDS) -> DataFrame:
    """Scores each document by a classifier fitted to the other folds only.

    ``docs`` has ``fold`` from 0, ``terms`` and ``label``.  The fits are independent Spark
    jobs; ``FITS_AT_ONCE`` of them run at a time.
    """

    def fit(fold: int) -> DataFrame:
        own = F.col("fold") == fold
        return fit_classifier(docs.where(~own), phrases).score(docs.where(own))

    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        return reduce(DataFrame.union, pool.map(fit, range(folds)))


def label_conflict_audit(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Every labelled review with the verdict of a classifier that never saw it.

    ``conflict`` marks reviews whose text reads otherwise than their stars say.
    """
    docs, phrases = merged_documents(spark, data_dir)
    fold = split_bucket("review_id", SPLIT_SEED) % folds
    docs = docs.select("review_id", "terms", F.col("label").cast("double").alias("label"), fold.alias("fold")).persist()
    scored = out_of_fold_scores(docs, phrases, folds).withColumn("label", F.col("label").cast("int"))
    return scored.select("review_id", "fold", "label", "margin", "prediction", (F.col("prediction") != F.col("label")).alias("conflict"))


CLASSIFICATION_METRICS_SQL = f"""
WITH j AS (
  SELECT CAST(r.stars >= 4 AS INTEGER) AS label, CAST(b.stars >= 3.5 AS INTEGER) AS prediction
  FROM ({RESTAURANT_REVIEWS_SQL}) r JOIN businesses b ON r.business_id = b.business_id),
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM j)
SELECT tp, fp, fn, tn,
  ((tp + fn) * coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0)
   + (tn + fp) * coalesce(2.0 * tn / nullif(2 * tn + fn + fp, 0), 0)) / (tp + fp + fn + tn) AS weighted_f1,
  (coalesce(1.0 * tp / nullif(tp + fn, 0), 0) + coalesce(1.0 * tn / nullif(tn + fp, 0), 0)) / 2 AS area_under_roc,
  CASE WHEN tp + fp = 0 THEN 1.0 * (tp + fn) / (tp + fp + fn + tn)
       ELSE coalesce(1.0 * tp / nullif(tp + fn, 0), 0) * tp / (tp + fp)
            + (1 - coalesce(1.0 * tp / nullif(tp + fn, 0), 0)) * (1.0 * tp / (tp + fp) + 1.0 * (tp + fn) / (tp + fp + fn + tn)) / 2
  END AS area_under_pr
FROM c
"""


def classification_metrics(
    spark: SparkSession, data_dir: str, cut: float = 3.5, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """Metrics of a fixed rule (business site rating >= cut predicts positive),
    pinning the metric definitions on a deterministic model."""
    columns = ["business_id", "stars", "useful", "funny", "cool"]
    labelled = restaurant_review_rows(spark, data_dir, category, city, columns).select(
        "business_id", sentiment_label("rating").alias("label")
    )
    stars = tables.businesses(spark, data_dir).select("business_id", F.col("stars").alias("site_stars"))
    rows = labelled.join(stars, "business_id").withColumn("prediction", (F.col("site_stars") >= cut).cast("int"))
    return M.classification_metrics(rows, "label", "prediction")


def sentiment_job(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The whole sentiment run: the k strongest terms of each side with their
    weights, beside the model's document counts and held-out metrics."""
    model, docs = fit_sentiment(spark, data_dir)
    test = model.score(docs.where(F.col("split") == "test")).select(
        "review_id", F.col("label").cast("int").alias("label"), "margin", "prediction"
    ).persist()
    n_train = docs.where(F.col("split") == "train").count()
    quality = prediction_metrics(test).first()
    return term_weight_table(model, k).select(
        "*", F.lit(n_train).cast("long").alias("n_train"), F.lit(quality["n_test"]).cast("long").alias("n_test"),
        *[
            F.lit(quality[name]).cast("double").alias(name)
            for name in ("weighted_f1", "roc_hard", "pr_hard", "roc_margin", "pr_margin")
        ],
    )
