"""Drawing documents that resemble a target collection, by importance resampling.

Texts are described by how often runs of one to three words fall into hashed
buckets.  A bucket that the target fills more than the corpus does has a positive
gain, and a document's weight is the sum of the gains of its word runs.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to how much likelier the target makes them.

Words come from the ``tokenizers`` library's pre-tokeniser, a plain regular
expression split that needs no training.  Each text is split once: the bucket numbers
are written to a table, from which both the bucket counts and the weights are read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from plateful.operators.dense_ids import number_rows
from plateful.runtime import scratch_path
from plateful.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
DRAW_PERCENT = 5
SEED = 42
# Everything in lower-cased text but ASCII letters, digits and characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Longer texts are split in stretches of about this many bytes, cut between words.
_STRETCH = 1 << 18


def _stretches(data: bytes) -> Iterator[bytes]:
    between, start = re.compile(_BETWEEN.encode()), 0
    while start < len(data):
        cut = between.search(data, start + _STRETCH)
        stop = cut.start() if cut else len(data)
        yield data[start:stop]
        start = stop


def word_run_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text and, sorted, the bucket of each run of one to three words.

    A run's bucket is the CRC-32 of its words, joined by single spaces, modulo ``buckets``.
    """
    splitter = Split(Regex(f"{_BETWEEN}+"), "removed")
    n_words, sums = 0, []
    # Checksums of the last word and of the last two, to go on from in the next stretch.
    one: list[int] = []
    two: list[int] = []
    for data in _stretches((text or "").encode().lower()):
        split = PreTokenizedString(data.decode())
        splitter.pre_tokenize(split)
        words = [data[start:end] for _, (start, end), _ in split.get_splits("original", "byte") if end > start]
        if not words:
            continue
        spaced = [b" " + word for word in words]
        singles = list(map(crc32, words))
        before = one + singles[:-1]
        pairs = list(map(crc32, spaced[len(words) - len(before) :], before))
        before = two + pairs[:-1]
        triples = list(map(crc32, spaced[len(words) - len(before) :], before))
        n_words += len(words)
        sums.append(np.array(singles + pairs + triples, np.uint32) % np.uint32(buckets))
        one, two = singles[-1:], pairs[-1:]
    return n_words, np.sort(np.concatenate(sums)) if sums else np.zeros(0, np.uint32)


def _bucket_table(docs: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``steps``, the differences between the sorted bucket numbers.

    The differences are small numbers, which the table's compression stores well.
    """
    kind = docs.schema[id_col].dataType

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_run_buckets(text.as_py(), buckets) for text in batch.column(1)]
            steps = [np.diff(b, prepend=np.uint32(0)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32) for _, b in found]
            yield pa.record_batch([
                batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([len(b) for _, b in found], pa.int64()),
                pa.array([s.tobytes() for s in steps], pa.binary()),
            ], names=["id", "n_words", "n_features", "steps"])

    path = scratch_path(docs.sparkSession, "word_runs")
    schema = f"id {kind.simpleString()}, n_words long, n_features long, steps binary"
    docs.select(id_col, text_col).mapInArrow(split, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _bucket_numbers(steps: pa.Scalar, buckets: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps.as_buffer(), np.uint16 if buckets <= 1 << 16 else np.uint32), dtype=np.int64)


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs fall into each bucket: a task passes on one number for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for steps in batch.column(0):
                counts += np.bincount(_bucket_numbers(steps, buckets), minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    found = runs.select("steps").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target makes each bucket, rounded down.

    Every bucket counts once more than it was seen.
    """
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = [(int(t) + 1) * in_corpus / ((int(s) + 1) * in_target) for s, t in zip(corpus, target)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample_like(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """Draws ``percent`` percent of the documents with ``min_words`` words or more, favouring those like ``target``.

    Returns a row for each row of ``docs``: its id, ``n_words``, ``n_features`` (word
    runs), ``weight``, ``score`` (the weight with noise) and ``rank``: 1, 2, 3 and so on
    for the documents drawn, null for the others.  The noise depends on ``seed`` and the
    id alone, so reruns draw the same documents.

    A null or empty text has no words and weight 0.  Equal scores rank by ascending
    id, null last.  Rows that repeat an id share its noise, and each can be drawn.  Without
    target texts all documents are about equally likely.
    """
    runs = _bucket_table(docs, id_col, text_col, buckets)
    wanted = _bucket_table(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")), "id", "text", buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[_bucket_numbers(steps, buckets)].sum()) for steps in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(weights, pa.int64())], names=["id", "n_words", "n_features", "weight"])

    kind = dict(runs.dtypes)["id"]
    weighed = runs.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))

    enough = F.col("n_words") >= min_words
    order = [enough.desc(), F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features")]
    ranked = number_rows(scored, order, "rank", id_type="long")
    drawn = ranked.where(enough).count() * percent // 100
    return ranked.select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def draw_documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all ``documents`` by their likeness to the ``benchmark`` texts, and the twentieth that is drawn."""
    found = resample_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
