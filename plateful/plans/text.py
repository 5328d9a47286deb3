"""Text jobs: labelled reviews, tokens, frequent trigrams, phrase merging,
term counts and TF-IDF in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateful.functions.reviews import sentiment_label
from plateful.functions.text import (
    ENGLISH_STOP_WORDS,
    clean_text,
    drop_empty,
    merge_phrases as merge_phrases_expr,
    remove_stop_words,
    tokenize,
)
from plateful.operators import text_features as TF
from plateful.operators.scope import DEFAULT_CATEGORY, DEFAULT_CITY
from plateful.plans.reviews import CURRENT_REVIEWS_SQL, RESTAURANT_REVIEWS_SQL, current, restaurant_review_rows
from plateful.sources import tables

# ---------------------------------------------------------------------------
# Reference statements.

CLEAN_SQL_PATTERN = r"'[\x21-\x40\x5B-\x60\x7B-\x7E\r\t\n]'"
SEPARATORS_SQL = r"'[ \t\n\r\f\x0B]'"
STOP_WORDS_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def words_sql(text: str) -> str:
    """Tokenizer semantics in DuckDB: lower-case, split at each separator,
    drop trailing empties; the empty text gives one empty word."""
    low = f"lower({text})"
    stripped = f"regexp_replace({low}, '[ \\t\\n\\r\\f\\x0B]+$', '')"
    return (
        f"(CASE WHEN {low} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, {SEPARATORS_SQL}) END)"
    )


def filtered_sql(words: str) -> str:
    return f"list_filter({words}, lambda w: NOT list_contains({STOP_WORDS_SQL}, lower(w)))"


def trigrams_sql(words: str) -> str:
    w = words
    return (
        f"list_filter(list_transform(range(1, len({w}) - 1), lambda i: CASE WHEN {w}[i] <> '' AND {w}[i + 1] <> '' "
        f"AND {w}[i + 2] <> '' THEN {w}[i] || ' ' || {w}[i + 1] || ' ' || {w}[i + 2] END), lambda g: g IS NOT NULL)"
    )


LABELLED_REVIEWS_SQL = f"""
SELECT review_id, regexp_replace(text, {CLEAN_SQL_PATTERN}, '', 'g') AS text, CAST(stars >= 4 AS INTEGER) AS label
FROM ({RESTAURANT_REVIEWS_SQL})
"""

REVIEW_TOKENS_SQL = f"""
SELECT review_id, words, {filtered_sql('words')} AS filtered
FROM (SELECT review_id, {words_sql('text')} AS words FROM ({LABELLED_REVIEWS_SQL}) WHERE text IS NOT NULL)
"""

FREQUENT_TRIGRAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, trigram) AS INTEGER) AS rank, trigram, n FROM (
  SELECT trigram, count(*) AS n FROM (
    SELECT unnest({trigrams_sql('words')}) AS trigram
    FROM (SELECT {words_sql('text')} AS words FROM ({LABELLED_REVIEWS_SQL}) WHERE text IS NOT NULL))
  GROUP BY trigram HAVING count(*) >= 51)
ORDER BY n DESC, trigram LIMIT 40
"""

MERGE_PHRASES_SQL = f"""
SELECT l.review_id,
       list_reduce(coalesce(p.phrases, []::VARCHAR[]), lambda acc, x: replace(acc, x, replace(x, ' ', '_')), lower(l.text)) AS merged
FROM ({LABELLED_REVIEWS_SQL}) l, (SELECT list(trigram ORDER BY rank) AS phrases FROM ({FREQUENT_TRIGRAMS_SQL})) p
WHERE l.text IS NOT NULL
"""

_TERM_COUNTS_SQL = f"""
WITH m AS ({MERGE_PHRASES_SQL}),
d AS (SELECT review_id, list_filter({filtered_sql(words_sql('merged'))}, lambda w: w <> '') AS terms FROM m),
tf AS (SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(terms) AS term FROM d) GROUP BY ALL),
v AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term ORDER BY total DESC, term LIMIT 262144)
"""

TERM_FREQUENCY_SQL = _TERM_COUNTS_SQL + "SELECT tf.review_id, tf.term, tf.tf, v.df FROM tf JOIN v USING (term)"

TF_IDF_SQL = _TERM_COUNTS_SQL + """
SELECT tf.review_id, tf.term, tf.tf, ln(((SELECT count(*) FROM m) + 1.0) / (v.df + 1)) AS idf,
       tf.tf * ln(((SELECT count(*) FROM m) + 1.0) / (v.df + 1)) AS tfidf
FROM tf JOIN v USING (term)
"""

BUSINESS_DISTINCTIVE_TERMS_SQL = f"""
WITH d AS (
  SELECT r.business_id, b.name, regexp_replace(r.text, {CLEAN_SQL_PATTERN}, '', 'g') AS text
  FROM ({CURRENT_REVIEWS_SQL}) r JOIN businesses b USING (business_id) WHERE r.text IS NOT NULL),
w AS (SELECT business_id, name, unnest({filtered_sql(words_sql('text'))}) AS term FROM d),
c AS (SELECT business_id, name, term, count(*) AS n FROM w WHERE term <> '' GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM c),
r AS (SELECT *, round(n * ln(((SELECT count(DISTINCT business_id) FROM d) + 1.0) / (df + 1)), 6) AS score FROM s)
SELECT business_id, name, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, n, df, score
FROM r QUALIFY rank <= 10
"""


# ---------------------------------------------------------------------------
# Jobs.


def labelled_review_table(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """Sentiment rows with their business and rating kept: ``review_id``,
    ``business_id``, ``rating``, cleaned ``text`` and ``label``."""
    rows = restaurant_review_rows(spark, data_dir, category, city)
    return rows.select(
        "review_id", "business_id", "rating",
        clean_text("text").alias("text"),
        sentiment_label("rating").alias("label"),
    )


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment training rows: id, cleaned text, 0/1 label (4 stars and up)."""
    return labelled_review_table(spark, data_dir).select("review_id", "text", "label")


def _texted(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_review_table(spark, data_dir).where(F.col("text").isNotNull())


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each labelled review, with and without stop words."""
    words = _texted(spark, data_dir).select("review_id", tokenize("text").alias("words"))
    return words.select("review_id", "words", remove_stop_words("words").alias("filtered"))


def frequent_trigram_table(
    docs: DataFrame, min_count: int = TF.PHRASE_MIN_COUNT, top_k: int = TF.PHRASE_TOP_K
) -> DataFrame:
    """Ranked top trigrams of the ``text`` column of ``docs``."""
    counts = TF.trigram_counts(docs.select(tokenize("text").alias("words")))
    return TF.top_trigrams(counts, min_count, top_k)


def frequent_trigrams(
    spark: SparkSession, data_dir: str, min_count: int = TF.PHRASE_MIN_COUNT, top_k: int = TF.PHRASE_TOP_K
) -> DataFrame:
    """The top_k trigrams seen at least min_count times across labelled reviews."""
    return frequent_trigram_table(_texted(spark, data_dir), min_count, top_k)


def merged_documents(
    spark: SparkSession, data_dir: str, min_count: int = TF.PHRASE_MIN_COUNT, top_k: int = TF.PHRASE_TOP_K
) -> tuple[DataFrame, list[str]]:
    """Labelled reviews with non-null text, phrase-merged, and the phrases used.

    Columns: ``review_id``, ``business_id``, ``rating``, ``label``, ``merged``,
    ``terms``.
    """
    # Read twice (phrase mining, then merging): keep the de-duplicated rows.
    docs = _texted(spark, data_dir).persist()
    phrases = TF.phrase_list(frequent_trigram_table(docs, min_count, top_k))
    merged = docs.withColumn("merged", merge_phrases_expr(F.lower("text"), phrases))
    merged = merged.withColumn("terms", drop_empty(remove_stop_words(tokenize("merged"))))
    return merged, phrases


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled review text with the chosen trigrams joined into single tokens."""
    docs, _ = merged_documents(spark, data_dir)
    return docs.select("review_id", "merged")


def _vocab_counts(spark: SparkSession, data_dir: str, vocab_size: int) -> tuple[DataFrame, DataFrame]:
    docs, _ = merged_documents(spark, data_dir)
    # Read for the vocabulary and again for its terms.
    tf = TF.term_counts(docs).persist()
    return docs, TF.restrict_to_vocabulary(tf, TF.vocabulary(tf, vocab_size))


def term_frequency(spark: SparkSession, data_dir: str, vocab_size: int = TF.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Per document and vocabulary term: its count and document frequency."""
    _, counts = _vocab_counts(spark, data_dir, vocab_size)
    return counts.select("review_id", "term", "tf", "df")


def tf_idf(spark: SparkSession, data_dir: str, vocab_size: int = TF.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """TF-IDF of every vocabulary term in every labelled review (unnormalised)."""
    docs, counts = _vocab_counts(spark, data_dir, vocab_size)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    weight = TF.idf(int(n_docs), F.col("df"))
    return counts.select("review_id", "term", "tf", weight.alias("idf"), (F.col("tf") * weight).alias("tfidf"))


def business_distinctive_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words that most set each business's reviews apart from those of other businesses."""
    businesses = tables.businesses(spark, data_dir).select("business_id", "name")
    reviewed = current(spark, data_dir).where(F.col("text").isNotNull()).select("business_id", "text")
    reviewed = reviewed.join(businesses.select("business_id"), "business_id", "left_semi")
    words = drop_empty(remove_stop_words(tokenize(clean_text("text"))))
    top = TF.distinctive_terms(reviewed.select("business_id", words.alias("terms")), "business_id", k)
    return top.join(businesses, "business_id").select("business_id", "name", "rank", "term", "n", "df", "score")
