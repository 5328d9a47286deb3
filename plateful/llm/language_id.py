"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary gives the pieces; every language has its own piece
probabilities.  A word's probability in a language is the sum over all ways to
cut it into pieces, which a forward algorithm computes without listing them.
Single bytes are pieces too, so every word has a probability.

Training is expectation maximisation over word counts by language.  Each word
is evaluated once for a group of texts, for all languages together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateful.llm.words import Texts, byte_table, mix, row_of, split_words, text_groups
from plateful.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
TRAINING_DOCS = 8000
ROUNDS = 3
#: Longer words are evaluated in parts of this many bytes.
PART_BYTES = 24
_LONGEST_PIECE = 8
_LETTERS = byte_table(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_SPACE = 0x20


class Pieces(NamedTuple):
    """The vocabulary as byte strings packed into integers, in order."""

    keys: np.ndarray


def _pack(rows: np.ndarray) -> np.ndarray:
    """Packs up to eight bytes a row into one integer; zero bytes fill the end."""
    return np.ascontiguousarray(np.pad(rows, ((0, 0), (0, 8 - rows.shape[1])))).view(">u8").ravel().astype(np.uint64)


def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece vocabulary, lower-cased, of at most eight bytes, and all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found = {bytes([b]) for b in range(1, 256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            found.add(model.id_to_piece(i).replace("▁", " ").encode().lower())
    rows = [np.frombuffer(p.ljust(8, b"\0"), np.uint8) for p in found if 0 < len(p) <= _LONGEST_PIECE]
    return Pieces(np.unique(_pack(np.stack(rows))))


class Parts(NamedTuple):
    """Distinct words, or parts of long ones: padded bytes with a leading space, and sizes."""

    data: np.ndarray
    sizes: np.ndarray


def _parts(texts: Texts) -> tuple[Parts, np.ndarray, np.ndarray]:
    """The distinct parts of the texts' words; for each occurrence its part and its row."""
    words = split_words(texts, _LETTERS)
    rows, starts, sizes, hashes = row_of(words.bounds), words.starts, words.ends - words.starts, words.hashes
    if (sizes > PART_BYTES).any():
        n = -(-sizes // PART_BYTES)
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        rows, hashes = np.repeat(rows, n), np.where(np.repeat(n, n) > 1, mix(np.repeat(hashes, n) + number.astype(np.uint64)), np.repeat(hashes, n))
        ends = np.repeat(starts + sizes, n)
        starts = np.repeat(starts, n) + number * PART_BYTES
        sizes = np.minimum(ends - starts, PART_BYTES)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    starts, sizes = starts[first], sizes[first]
    padded = np.concatenate([texts.data, np.zeros(PART_BYTES, np.uint8)])
    data = np.full((len(first), PART_BYTES + 1), _SPACE, np.uint8)
    data[:, 1:] = np.lib.stride_tricks.sliding_window_view(padded, PART_BYTES)[starts] if len(first) else 0
    data[:, 1:] *= np.arange(PART_BYTES) < sizes[:, None]
    upper = (data >= 65) & (data <= 90)
    data[upper] += 32
    return Parts(data, sizes + 1), which, rows


def _sum_segmentations(parts: Parts, pieces: Pieces, chances: np.ndarray) -> tuple[np.ndarray, list]:
    """Forward sums [byte, part, language]: the chance of each part up to each byte;
    and the pieces found: (part, from, to, piece)."""
    most = int(parts.sizes.max(initial=0))
    ahead = np.zeros((most + 1, len(parts.sizes), chances.shape[1]))
    ahead[0] = 1
    steps = []
    order_free = np.arange(len(parts.sizes))
    for end in range(1, most + 1):
        live = order_free[parts.sizes >= end]
        for size in range(1, min(end, _LONGEST_PIECE) + 1):
            keys = _pack(parts.data[live, end - size : end])
            at = np.minimum(np.searchsorted(pieces.keys, keys), len(pieces.keys) - 1)
            hit = pieces.keys[at] == keys
            part, piece = live[hit], at[hit]
            ahead[end][part] += ahead[end - size][part] * chances[piece]
            steps.append((part, end - size, end, piece))
    return ahead, steps


def train_pieces(counts: DataFrame, languages: list[str], pieces: Pieces, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities [piece, language] from ``data`` (bytes), ``size``, ``language`` (number) and ``n``."""
    spark = counts.sparkSession
    chances = np.full((len(pieces.keys), len(languages)), 1 / len(pieces.keys))
    for _ in range(rounds):
        now = spark.sparkContext.broadcast(chances)

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(len(batch), -1)
                parts = Parts(data, batch.column(1).to_numpy())
                ahead, steps = _sum_segmentations(parts, pieces, now.value)
                language, n, every = batch.column(2).to_numpy(), batch.column(3).to_numpy(), np.arange(len(batch))
                own = ahead[:, every, language]
                behind = np.zeros_like(own)
                behind[parts.sizes, every] = n / own[parts.sizes, every]
                sums = np.zeros(now.value.size)
                for part, start, end, piece in reversed(steps):
                    weight = now.value[piece, language[part]] * behind[end][part]
                    behind[start][part] += weight
                    at = piece * len(languages) + language[part]
                    sums += np.bincount(at, own[start][part] * weight, minlength=len(sums)) if len(at) > 10_000 else 0
                    if len(at) <= 10_000:
                        np.add.at(sums, at, own[start][part] * weight)
                at = np.flatnonzero(sums)
                yield pa.record_batch({"at": at, "value": sums[at]})

        found = counts.mapInArrow(expect, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        sums = np.full(chances.size, 0.1)
        sums[found["at"].astype(int)] += found["value"]
        sums = sums.reshape(chances.shape)
        chances = sums / sums.sum(axis=0)
    return chances


def identify_languages(docs: DataFrame, training: DataFrame, vocabulary: str, max_docs: int = TRAINING_DOCS, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, learned from ``training``.

    Both have ``doc_id`` and ``text``, ``training`` also ``lang``.  ``vocabulary`` is the path of a
    sentencepiece model.  About ``max_docs`` documents of each language are used,
    chosen by a hash of their ids.

    A text that is null or has no letter is ``und``, with score 0, and so is every text
    if nothing was learned.  Equal scores go to the first language by name.  All
    rows and other columns stay; columns with the new names are replaced.
    """
    spark = docs.sparkSession
    pieces = read_pieces(vocabulary)
    marked = training.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r["lang"]: r["n"] for r in marked.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    docs = docs.drop("lang_pred", "score")
    if not languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_docs / sizes[k]))]), F.col("lang"))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    number = F.array_position(F.array(*[F.lit(k) for k in languages]), F.col("lang")) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(1)):
                parts, which, rows = _parts(texts)
                of_row = batch.column(0).to_numpy()[texts.first_row :][rows]
                pair, n = np.unique(which * len(languages) + of_row, return_counts=True)
                part = pair // len(languages)
                yield pa.record_batch({
                    "data": pa.array([d.tobytes() for d in parts.data[part]], pa.binary()), "size": parts.sizes[part],
                    "language": pair % len(languages), "n": n,
                })

    schema = "data binary, size long, language long, n long"
    counts = (
        chosen.select(number.cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)
        .groupBy("data", "size", "language").agg(F.sum("n").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    )
    chances = spark.sparkContext.broadcast(train_pieces(counts, languages, pieces, rounds))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    source = docs.withColumn("_letters", letters)
    at = docs.columns.index("text")
    names = np.array(languages, dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(at)):
                parts, which, rows = _parts(texts)
                n = len(texts.bounds) - 1
                ahead, _ = _sum_segmentations(parts, pieces, chances.value)
                logs = np.log(ahead[parts.sizes, np.arange(len(parts.sizes))])
                total = np.stack([np.bincount(rows, logs[which, i], minlength=n) for i in range(len(languages))], axis=1)
                best = total.argmax(axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                kept = batch.slice(texts.first_row, n)
                real = kept.column(len(kept.columns) - 1).to_numpy(zero_copy_only=False).astype(bool)
                values = [pa.array(np.where(real, names[best], "und"), pa.string()), pa.array(np.where(real, score, 0.0))]
                yield pa.record_batch([*kept.columns[:-1], *values], names=[*kept.schema.names[:-1], "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return source.mapInArrow(identify, schema)


def identify_document_languages(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every text of ``documents``, learned from three quarters of them.

    ``vocabulary`` defaults to the piece vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_table(spark, data_dir, "documents")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    texts = docs.select("doc_id", "text", out.alias("held_out"))
    found = identify_languages(texts, docs.where(~out).select("doc_id", "text", "lang"), path)
    return found.select("doc_id", "held_out", "lang_pred", "score")
