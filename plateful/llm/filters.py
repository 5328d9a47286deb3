"""Fixed-size membership filters and counters that tasks can carry.

Both have a size set by a parameter, whatever the data's size, so broadcasting
them is safe.  They only ever let too much through or count too much: callers
use them to skip work early and decide exactly afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateful.llm.words import mix

FILTER_BITS = 1 << 25
MAX_FILTER_BITS = 1 << 29
_BLOCK = 1 << 16


def filter_bit(values: np.ndarray, bits: int) -> np.ndarray:
    return (mix(values.view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64)


def membership_filter(values: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit array (packed, ``bits``/8 bytes) of the first column's long values.

    Only the packed words of the array reach the driver: at most ``bits``/64 rows.
    """

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = np.unique(filter_bit(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), bits))
            word, first = np.unique(bit >> 6, return_index=True)
            value = np.left_shift(np.uint64(1), (bit & 63).astype(np.uint64))
            merged = np.bitwise_or.reduceat(value, first) if len(bit) else value
            yield pa.record_batch({"word": word, "value": merged.view(np.int64)})

    name = values.columns[0]
    packed = (
        values.select(F.col(name).cast("long")).where(F.col(name).isNotNull())
        .mapInArrow(words_of, "word long, value long")
        .groupBy("word").agg(F.bit_or("value").alias("value"))
        .toArrow()
    )
    table = np.zeros(bits // 64, np.int64)
    table[packed["word"].to_numpy()] = packed["value"].to_numpy()
    return table


def bits_for(count: int) -> int:
    """Filter size at which some three in a hundred other values pass, up to 64 MB."""
    return min(MAX_FILTER_BITS, max(FILTER_BITS, 1 << (32 * count).bit_length()))


def passes(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for every value that was put in, and for few others."""
    bit = filter_bit(values, len(table) * 64)
    return (table[bit >> 6] >> (bit & 63)) & 1 == 1


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows whose value of the first column of ``gone``, a long, is not in it; null is never in it.

    Most rows surely stay by a membership filter.  Only the others are shuffled,
    so wide rows such as texts stay where they are.
    """
    name = gone.columns[0]
    gone = gone.where(F.col(name).isNotNull()).distinct().persist(StorageLevel.DISK_ONLY)
    table = rows.sparkSession.sparkContext.broadcast(membership_filter(gone, bits_for(gone.count())))

    def listed(values: pa.Array) -> pa.Array:
        found = passes(table.value, values.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(found & values.is_valid().to_numpy(zero_copy_only=False))

    maybe = F.arrow_udf(listed, "boolean")(F.col(name).cast("long"))
    return rows.where(~maybe).union(rows.where(maybe).join(gone, name, "left_anti").select(*rows.columns))


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts as single bytes if they all fit."""
    return counts.astype(np.uint8) if counts.max() < 256 else counts


def hashed_counts(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], slots: int) -> np.ndarray:
    """How often the corpus holds each hash, in ``slots`` counters that hashes share.

    ``hashes_of`` gives the hashes of a batch of ``df``.  Each task sums its
    rows in one array and passes it on in compressed blocks, which are summed
    block by block.  The counters come back on a scale of four steps for each
    doubling, as one byte each.
    """

    size = min(slots, _BLOCK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.uint32)
        for batch in batches:
            for hashes in hashes_of(batch):
                np.add.at(counts, (hashes & np.uint64(slots - 1)).astype(np.int64), np.uint32(1))
        if counts.any():
            blocks = [zlib.compress(_narrow(b).tobytes(), 1) for b in counts.reshape(-1, min(slots, _BLOCK))]
            yield pa.record_batch({"block": np.arange(len(blocks)), "counts": pa.array(blocks, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = zlib.decompress(packed.as_py())
                counts = np.frombuffer(raw, np.uint8 if len(raw) == size else np.uint32)
                total[block] = total.get(block, np.uint64(0)) + counts.astype(np.uint64)
        for block, counts in total.items():
            level = np.minimum(127, np.ceil(4 * np.log2(np.maximum(counts, 1).astype(float)))).astype(np.uint8)
            yield pa.record_batch({"block": [block], "counts": pa.array([level.tobytes()], pa.binary())})

    schema = "block long, counts binary"
    found = df.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow()
    levels = np.zeros(slots, np.uint8)
    for block, packed in zip(found["block"].to_pylist(), found["counts"].to_pylist()):
        levels[block * size : (block + 1) * size] = np.frombuffer(packed, np.uint8)
    return levels
