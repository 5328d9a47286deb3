"""Text features in long form: trigram counts, phrase choice, term counts, IDF.

Long form (one row per document and term) keeps every step a plain
group-by or join that Spark combines map-side; the vocabulary is a bounded
top-k and is the only thing small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateful.functions.text import clean_text, drop_empty, merge_phrases, remove_stop_words, tokenize, trigrams
from plateful.operators.dense_ids import number_rows

DEFAULT_VOCAB_SIZE = 262_144
PHRASE_MIN_COUNT = 51
PHRASE_TOP_K = 40


def trigram_counts(df: DataFrame, words_col: str = "words") -> DataFrame:
    """Occurrences of every trigram over all documents: ``trigram``, ``n``."""
    return (
        df.select(F.explode(trigrams(words_col)).alias("trigram"))
        .groupBy("trigram")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_trigrams(counts: DataFrame, min_count: int = PHRASE_MIN_COUNT, top_k: int = PHRASE_TOP_K) -> DataFrame:
    """The top_k trigrams seen at least min_count times, ranked by count then text."""
    order = [F.col("n").desc(), F.col("trigram").asc()]
    top = counts.where(F.col("n") >= min_count).orderBy(*order).limit(top_k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "trigram", "n")


def phrase_list(ranked: DataFrame) -> list[str]:
    """The chosen phrases in rank order (a bounded top-k, safe to collect)."""
    return [r["trigram"] for r in ranked.orderBy("rank").select("trigram").collect()]


def document_terms(text: str | Column, phrases: list[str], cleaned: bool = True) -> Column:
    """Terms of a document: (cleaned,) lower-cased, phrase-merged, split into
    words, stop words and empty words removed."""
    t = F.col(text) if isinstance(text, str) else text
    if not cleaned:
        t = clean_text(t)
    merged = merge_phrases(F.lower(t), phrases)
    return drop_empty(remove_stop_words(tokenize(merged)))


def term_counts(docs: DataFrame, id_col: str = "review_id", terms_col: str = "terms") -> DataFrame:
    """``(id, term, tf)`` for every term occurring in a document."""
    return (
        docs.select(id_col, F.explode(terms_col).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def vocabulary(tf: DataFrame, size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``size`` terms with the greatest total count (ties: term ascending),
    with their document frequency ``df`` and ``total``.

    No single task sorts candidates: a histogram of totals (at most ``size``
    rows reach the driver) gives the cut-off total; terms above it are all
    kept, and only the terms tied at the cut-off are ranked, by the
    range-partitioned numbering, to fill the remaining places.
    """
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    histogram = (
        stats.groupBy("total").agg(F.count(F.lit(1)).alias("n_terms"))
        .orderBy(F.col("total").desc()).limit(size).collect()
    )
    kept = 0
    for row in histogram:
        if kept + row["n_terms"] > size:
            cutoff, room = row["total"], size - kept
            above = stats.where(F.col("total") > cutoff)
            tied = number_rows(stats.where(F.col("total") == cutoff), [F.col("term").asc()], "_place")
            return above.unionByName(tied.where(F.col("_place") <= room).drop("_place"))
        kept += row["n_terms"]
        if kept == size:
            return stats.where(F.col("total") >= row["total"])
    return stats


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """Vocabulary terms by total count descending, then term (bounded by the
    vocabulary size, so safe to collect)."""
    return [r["term"] for r in vocab.orderBy(F.col("total").desc(), F.col("term").asc()).select("term").collect()]


def restrict_to_vocabulary(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """Keeps vocabulary terms only, adding their ``df``.

    The vocabulary is capped at its size parameter, so broadcasting it is
    bounded regardless of corpus size.
    """
    return tf.join(F.broadcast(vocab.select("term", "df")), "term")


def idf(n_docs: Column | int, df: Column) -> Column:
    """Smoothed inverse document frequency ln((N + 1) / (df + 1))."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log((n + 1) / (df + 1))


def distinctive_terms(docs: DataFrame, group: str, k: int) -> DataFrame:
    """The k terms of each group with the highest TF-IDF, taking all its documents as one.

    ``docs`` has ``group`` and ``terms``.  Returns ``group``, ``rank`` from 1, ``term``, ``n``
    (uses in the group), ``df`` (groups with the term) and ``score``, to 6 decimals; of equal
    scores the smaller term comes first.  Uses are added up before the shuffle, so a group with
    very many documents costs no more than its vocabulary.
    """
    # A null term for every document counts the groups, also those without terms, in the same pass.
    terms = F.explode(F.array_append("terms", F.lit(None)))
    counts = docs.select(group, terms.alias("term")).groupBy(group, "term").agg(F.count("*").alias("n")).persist()
    n_groups = counts.where(F.col("term").isNull()).count()
    found = counts.where(F.col("term").isNotNull())
    holders = found.groupBy("term").agg(F.count("*").alias("df"))
    scored = found.join(holders, "term").withColumn("score", F.round(F.col("n") * idf(n_groups, F.col("df")), 6))
    order = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col("term").asc())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(group, "rank", "term", "n", "df", "score")
