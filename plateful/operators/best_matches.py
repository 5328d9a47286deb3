"""Exact top-k matches between two sets of vectors by their inner product.

Every query is compared with every candidate, but only block by block: a task gets one
block of queries and one of candidates, and passes on the best matches of each query.
So neither the vectors nor the scores of all pairs are ever in one place.  With vectors
of length 1 the inner product is the cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a block: the best matches passed on grow with the number of candidate blocks.
BLOCK_ROWS = 1 << 15
# Scores that a task holds at a time.
_SCORES = 1 << 22


def unit_vector(vector: str | Column) -> Column:
    """The vector at length 1, as doubles; null for one of zeros only."""
    v = F.transform(vector, lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    return F.when(length > 0, F.transform(v, lambda x: x / length))


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = vectors.combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else flat
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _block_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """``id``, ``match`` and ``score`` of the k best candidates of each query; ties go to the smaller id."""
    candidates = candidates.sort_by("match")
    ids, matches = queries["id"].to_numpy(), candidates["match"].to_numpy()
    found: list[tuple[np.ndarray, ...]] = []
    step = max(1, _SCORES // max(1, len(matches)))
    if len(ids) and len(matches):
        left, right = _matrix(queries["vector"], len(ids)), _matrix(candidates["vector"], len(matches))
    for start in range(0, len(ids) if len(matches) else 0, step):
        part = left[start : start + step]
        # Added up in one order for every pair, so equal vectors have equal scores.
        scores = np.zeros((len(part), len(matches)))
        for d in range(part.shape[1]):
            scores += part[:, d, None] * right[None, :, d]
        excluded = queries["excluded"].slice(start, step).combine_chunks()
        rows = np.repeat(np.arange(len(part)), excluded.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        barred = excluded.flatten().to_numpy(zero_copy_only=False)
        places = np.minimum(np.searchsorted(matches, barred), len(matches) - 1)
        known = matches[places] == barred
        scores[rows[known], places[known]] = -np.inf
        least = np.partition(scores, max(0, len(matches) - k), axis=1)[:, max(0, len(matches) - k), None]
        row, place = np.nonzero((scores >= least) & (scores > -np.inf))
        score = scores[row, place]
        order = np.lexsort((place, -score, row))
        row, place, score = row[order], place[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((ids[start + row[first]], matches[place[first]], score[first]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [ids[:0], ids[:0], np.zeros(0)]
    return pa.table({"id": pa.array(columns[0], pa.int32()), "match": pa.array(columns[1], pa.int32()), "score": columns[2]})


def best_matches(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k candidates with the greatest inner product for each query, fewer if there are fewer.

    ``queries``: ``id`` (int), ``vector`` and ``excluded``, the ids it must not match.
    ``candidates``: ``id`` and ``vector``.  Returns ``id``, ``match``, ``score`` and ``rank``
    from 1; of equal scores the smaller id comes first.
    """
    parts = [max(1, math.ceil(side.count() / block_rows)) for side in (queries, candidates)]

    def blocks(side: DataFrame, own: str, other: str, own_parts: int, other_parts: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return side.select("*", F.pmod(F.hash("id"), F.lit(own_parts)).alias(own)).select("*", every.alias(other))

    left = blocks(queries.select("id", "vector", "excluded"), "query_block", "block", *parts)
    right = blocks(candidates.select("id", "vector"), "block", "query_block", *parts[::-1]).withColumnRenamed("id", "match")
    pairs = left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block"))
    found = pairs.applyInArrow(lambda q, c: _block_matches(q, c, k), "id int, match int, score double")
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("match").asc())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
