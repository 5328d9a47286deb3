"""Finding benchmark passages in documents by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words.  A window occurs in
a document only if all its short word shingles do, so it is enough to look for
its rarest one: shingles are ordered by how often the corpus has them, and a
window is joined by the first of that order alone.  The shingle's place in the
window gives the only possible place of the window in the document, which has
to lie within its words, and the words there are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateful.llm.filters import membership_filter, passes
from plateful.llm.words import ALPHANUMERIC, Words, shingles, split_words, text_groups, text_keys
from plateful.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
MIN_HIT_PERCENT = 5


def _benchmark_windows(benchmark: DataFrame, window: int, anchor: int) -> DataFrame:
    """A row for each window of each item: its words' hashes and its shingles; a
    shorter item is one window, and one with fewer words than a shingle is its own shingle."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(1), 1 << 16):
                words = split_words(texts, ALPHANUMERIC)
                out: dict[str, list] = {"item": [], "window": [], "words": [], "n": [], "anchors": []}
                for row in range(len(words.bounds) - 1):
                    found = words.hashes[words.bounds[row] : words.bounds[row + 1]]
                    size = min(window, len(found))
                    for start in range(len(found) - size + 1 if size else 0):
                        own = found[start : start + size]
                        out["item"].append(batch.column(0)[texts.first_row + row].as_py())
                        out["window"].append(int(shingles(own, size).view(np.int64)[0]))
                        out["words"].append(own.tobytes())
                        out["n"].append(size)
                        out["anchors"].append(shingles(own, min(anchor, size)).view(np.int64).tolist())
                yield pa.record_batch([
                    pa.array(out["item"], pa.string()), pa.array(out["window"], pa.int64()), pa.array(out["words"], pa.binary()),
                    pa.array(out["n"], pa.int64()), pa.array(out["anchors"], pa.list_(pa.int64())),
                ], names=list(out))

    return benchmark.mapInArrow(cut, "item string, window long, words binary, n long, anchors array<long>")


def _spots(words: Words, sizes: list[int], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of the shingles that pass the filter, for each shingle size."""
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    for size in sizes:
        found = shingles(words.hashes, size).view(np.int64)
        at = np.flatnonzero(passes(table, found))
        at = at[at + size <= last[at]]
        yield at, found[at]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window_words: int = WINDOW_WORDS, min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """For each row of ``docs``, how much of it is benchmark text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z as lower case.  Returns ``doc_id``, ``text_key`` (a hash of the words, which
    tells rows with one id apart), ``n_words``, ``n_hit`` (words inside an occurring
    window), ``n_items`` (items with an occurring window), ``items_sha256`` (of
    their ids, sorted as strings, joined by commas) and ``contaminated``: whether
    hits are at least ``min_hit_percent`` of the words.

    Null and empty texts have no words and are clean; items without words or
    with a null id are skipped.  Rows that repeat an id and text are returned
    once each, with equal values.  Other columns are ignored.
    """
    spark = docs.sparkSession
    anchor = min(ANCHOR_WORDS, window_words)
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string"))
    cut = _benchmark_windows(items, window_words, anchor).persist(StorageLevel.MEMORY_AND_DISK)
    windows = cut.groupBy("window").agg(F.first("words").alias("words"), F.first("n").alias("n"), F.first("anchors").alias("anchors"))
    places = windows.select("window", "words", "n", F.posexplode("anchors").alias("place", "anchor")).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = sorted(r[0] for r in cut.select(F.least("n", F.lit(anchor))).distinct().collect())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    # How often the corpus has each benchmark shingle, to join windows by their rarest.
    known = spark.sparkContext.broadcast(membership_filter(places.select("anchor")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0)):
                for _, found in _spots(split_words(group, ALPHANUMERIC), sizes, known.value):
                    values, n = np.unique(found, return_counts=True)
                    yield pa.record_batch({"anchor": values, "k": n})

    counts = texts.select("text").mapInArrow(count, "anchor long, k long").groupBy("anchor").agg(F.sum("k").alias("k"))
    rarest = F.min(F.struct(F.coalesce("k", F.lit(0)).alias("k"), "anchor", "place")).alias("rarest")
    prefixes = (
        places.join(counts, "anchor", "left").groupBy("window").agg(rarest, F.first("words").alias("words"), F.first("n").alias("n"))
        .where("rarest.k > 0").select("window", "words", "n", "rarest.anchor", "rarest.place").persist(StorageLevel.MEMORY_AND_DISK)
    )
    wanted = spark.sparkContext.broadcast(membership_filter(prefixes.select("anchor")))
    before, width = window_words, 2 * window_words

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and one for each shingle found, with the words around it."""
        for batch in batches:
            for group in text_groups(batch.column(1)):
                words = split_words(group, ALPHANUMERIC)
                n = np.diff(words.bounds)
                ids = batch.column(0).slice(group.first_row, len(n))
                place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], n)
                keys = text_keys(words)
                none = pa.nulls(len(n), pa.int64())
                yield pa.record_batch({"doc_id": ids, "text_key": keys, "n_words": n, "anchor": none, "at": none, "around": pa.nulls(len(n), pa.binary())})
                padded = np.concatenate([np.zeros(before, np.uint64), words.hashes, np.zeros(window_words, np.uint64)])
                for at, found in _spots(words, sizes, wanted.value):
                    row = np.searchsorted(words.bounds, at, side="right") - 1
                    around = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
                    yield pa.record_batch({
                        "doc_id": ids.take(pa.array(row)), "text_key": keys[row], "n_words": n[row], "anchor": found,
                        "at": place[at], "around": pa.array([a.tobytes() for a in around], pa.binary()),
                    })

    schema = "doc_id long, text_key long, n_words long, anchor long, at long, around binary"
    searched = texts.mapInArrow(search, schema).persist(StorageLevel.MEMORY_AND_DISK)
    start = F.col("at") - F.col("place")
    hits = (
        searched.where("anchor is not null").join(prefixes, "anchor")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .where(F.substring("around", (before - F.col("place")) * 8 + 1, F.col("n") * 8) == F.col("words"))
        .select("doc_id", "text_key", start.alias("start"), (start + F.col("n")).alias("stop"), "window").distinct()
    )

    row = ["doc_id", "text_key"]
    earlier = Window.partitionBy(*row).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("stop") - F.greatest("start", F.least("stop", F.coalesce(F.max("stop").over(earlier), F.lit(0))))
    covered = hits.select(*row, "start", "stop").distinct().withColumn("fresh", fresh).groupBy(*row).agg(F.sum("fresh").alias("n_hit"))
    found = (
        hits.select(*row, "window").distinct().join(cut.select("window", "item").distinct(), "window")
        .groupBy(*row).agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    result = searched.where("anchor is null").alias("d")
    for part, name in ((covered, "c"), (found, "f")):
        same = [F.col(f"d.{c}").eqNullSafe(F.col(f"{name}.{c}")) for c in row]
        result = result.join(part.alias(name), same[0] & same[1], "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return result.select(
        "d.doc_id", "d.text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias("contaminated"),
    )


def benchmark_passages_in_documents(spark, data_dir: str) -> DataFrame:
    """How much of each text of ``documents`` comes from the items of ``benchmark``."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark).drop("text_key")
