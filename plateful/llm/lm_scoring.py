"""Scoring texts with a hidden Markov language model.

The model walks through a few latent states, one step for each word, and each
state prefers some words.  Frequent words are symbols of their own; the others
fall into classes by length and ending.  A word of a class then has its share of
that class, by its count in the training texts.

Word counts cover every training text, and so does each turn of Baum-Welch
training: tasks add up the expected counts of their rows, Spark sums them, and the
next turn starts from the new model.  The texts are turned into symbols only once,
before the first turn.  Scores are exact
sequence likelihoods by the scaled forward recursion, with long texts computed
in stretches whose transfer matrices are then multiplied.

What a task carries is bounded: the model, and the counts of the most frequent
words.  Other words are scored by joining them to the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateful.llm.words import SPACED, Texts, Words, mix, split_words, text_groups, text_keys
from plateful.sources.tables import read_table

STATES = 6
TURNS = 6
SYMBOL_WORDS = 1 << 13
CARRIED_WORDS = 1 << 20
PSEUDO_COUNT = 0.1
_CLASSES = 256
_STRETCH = 64
_END = np.uint64(0x454E44)


class Vocabulary(NamedTuple):
    """Hashes and counts of carried words, in hash order; the symbol of each (classes
    follow the words); for each class its words' total and number of words; totals."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    n_symbols: int
    n_tokens: int
    n_words: int


class Model(NamedTuple):
    """Probabilities of the state before a text, of state after state, and of symbols [symbol, state]."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _tokens(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, then for all tokens, each text's end included: hashes, classes and bounds."""
    words = split_words(texts, SPACED)
    n = np.diff(words.bounds)
    bounds = words.bounds + np.arange(len(words.bounds))
    hashes = np.full(bounds[-1], _END, np.uint64)
    classes = np.zeros(bounds[-1], np.int64)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(len(n)), n)
    hashes[at] = words.hashes
    if len(at):
        classes[at] = np.minimum((words.ends - words.starts) // 2, 7) * 32 + (texts.data[words.ends - 1] & 31)
    return words, hashes, classes, bounds


def _count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash), ``kind`` (its class) and ``n``, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0)):
                _, hashes, classes, _ = _tokens(group)
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"word": found.view(np.int64), "kind": classes[first], "n": n})

    return texts.select("text").mapInArrow(count, "word long, kind long, n long").groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, symbol_words: int, carried_words: int) -> Vocabulary:
    """Picks the carried words, at most ``carried_words``, by a least count."""
    level = F.least(F.col("n"), F.lit(10_000))
    steps = counts.groupBy(level.alias("n")).agg(F.count("*").alias("k")).orderBy(F.desc("n")).toPandas()
    fitting = steps["n"][steps["k"].cumsum() <= carried_words]
    least = int(fitting.min()) if len(fitting) else 10_001
    carried = counts.where(F.col("n") >= least).toArrow()
    words = carried["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, n, kinds = words[order], carried["n"].to_numpy()[order], carried["kind"].to_numpy()[order]
    own = np.lexsort((words, -n))[:symbol_words]
    own = np.union1d(own, np.flatnonzero(words == _END))
    symbols = len(own) + kinds
    symbols[own] = np.arange(len(own))
    totals = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("k")).toPandas()
    tokens, kept = np.zeros(_CLASSES, np.int64), np.zeros(_CLASSES, np.int64)
    tokens[totals["kind"]], kept[totals["kind"]] = totals["n"], totals["k"]
    np.subtract.at(tokens, kinds[own], n[own])
    np.subtract.at(kept, kinds[own], 1)
    return Vocabulary(words, n, symbols, tokens, kept, len(own) + _CLASSES, int(totals["n"].sum()), int(totals["k"].sum()))


def _look_up(vocabulary: Vocabulary, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's symbol, and its count or -1 if the word isn't carried."""
    if not len(vocabulary.words):
        return vocabulary.n_symbols - _CLASSES + classes, np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
    carried = vocabulary.words[at] == hashes
    return np.where(carried, vocabulary.symbols[at], vocabulary.n_symbols - _CLASSES + classes), np.where(carried, vocabulary.counts[at], -1)


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts each text's tokens into stretches: their starts, lengths, and number in the text."""
    pieces = -(-np.diff(bounds) // _STRETCH)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(bounds[:-1], pieces) + number * _STRETCH
    return starts, np.minimum(np.repeat(bounds[1:], pieces) - starts, _STRETCH), number


def _expected_counts(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over the stretches, each begun from the model's usual state."""
    starts, lengths, number = _stretches(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, number = starts[order], lengths[order], number[order]
    usual = np.linalg.matrix_power(model.move, 64)[0]
    ones = np.ones((len(model.start), 1))  # a product with it sums short rows faster than sum()
    before = np.where((number == 0)[:, None], model.start, usual)
    ahead, states = before, []
    live = [int(np.searchsorted(-lengths, -step, side="left")) for step in range(_STRETCH)]
    for step in range(_STRETCH):
        k = live[step]
        if not k:
            break
        emitted = model.emit[symbols[starts[:k] + step]]
        now = (ahead[:k] @ model.move) * emitted
        now /= now @ ones
        states.append((ahead[:k], emitted, now))
        ahead = now
    emit, move, start = np.zeros_like(model.emit), np.zeros_like(model.move), np.zeros_like(model.start)
    behind, seen, shares = np.ones((0, len(start))), [], []
    for step in range(len(states) - 1, -1, -1):
        earlier, emitted, now = states[step]
        behind = np.concatenate([behind, np.ones((len(now) - len(behind), len(start)))])
        here = now * behind
        here /= here @ ones
        seen.append(symbols[starts[: len(now)] + step])
        shares.append(here)
        onward = emitted * behind
        back = onward @ model.move.T
        weight = 1 / ((earlier * back) @ ones)
        move += model.move * ((earlier * weight).T @ onward)
        if step == 0:
            first = number == 0
            start += ((earlier * back * weight)[first]).sum(axis=0)
        behind = back / (back @ ones)
    if seen:
        index, shares = np.concatenate(seen), np.concatenate(shares)
        for state in range(len(start)):
            emit[:, state] = np.bincount(index, shares[:, state], minlength=len(emit))
    return start, move, emit


def _log_likelihoods(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The natural log probability of each text's whole symbol sequence."""
    starts, lengths, number = _stretches(bounds)
    k = len(model.start)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    across, logs = np.tile(np.eye(k), (len(starts), 1, 1)), np.zeros(len(starts))
    for step in range(int(lengths.max(initial=0))):
        live = int(np.searchsorted(-lengths, -step, side="left"))
        now = (across[:live].reshape(-1, k) @ model.move).reshape(-1, k, k) * model.emit[symbols[starts[:live] + step]][:, None, :]
        scale = now.max(axis=(1, 2))
        logs[:live] += np.log(scale)
        across[:live] = now / scale[:, None, None]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pieces = -(-np.diff(bounds) // _STRETCH)
    first = np.cumsum(pieces) - pieces
    state, total = np.tile(model.start, (len(pieces), 1)), np.zeros(len(pieces))
    for step in range(int(pieces.max(initial=0))):
        live = np.flatnonzero(pieces > step)
        at = place[first[live] + step]
        now = np.einsum("ni,nij->nj", state[live], across[at])
        scale = now.sum(axis=1)
        total[live] += np.log(scale) + logs[at]
        state[live] = now / scale[:, None]
    return total


def train_model(texts: DataFrame, vocabulary: Vocabulary, states: int = STATES, turns: int = TURNS) -> Model:
    """Baum-Welch: each turn sums the expected counts of all texts (``text``)."""
    size = vocabulary.n_symbols
    counts = np.bincount(vocabulary.symbols, vocabulary.counts, minlength=size).astype(float)
    counts[size - _CLASSES :] = vocabulary.class_tokens
    usual = (counts + PSEUDO_COUNT) / (counts + PSEUDO_COUNT).sum()
    noise = np.random.default_rng(0).gamma(1.0, size=(size, states)) + 0.2
    emit = usual[:, None] * noise
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.3 / states) + 0.7 * np.eye(states), emit / emit.sum(axis=0))
    carried = texts.sparkSession.sparkContext.broadcast(vocabulary)
    code = np.min_scalar_type(size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0)):
                _, hashes, classes, bounds = _tokens(group)
                symbols, _ = _look_up(carried.value, hashes, classes)
                packed = [[x.tobytes()] for x in (symbols.astype(code), bounds.astype(np.int64))]
                yield pa.record_batch([pa.array(x, pa.binary()) for x in packed], names=["symbols", "bounds"])

    encoded = texts.select("text").mapInArrow(encode, "symbols binary, bounds binary").persist(StorageLevel.DISK_ONLY)
    for _ in range(turns):
        now = texts.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((1 + states + size, states))
            for batch in batches:
                for symbols, bounds in zip(batch.column(0), batch.column(1)):
                    found = _expected_counts(now.value, np.frombuffer(symbols.as_buffer(), code), np.frombuffer(bounds.as_buffer(), np.int64))
                    sums += np.concatenate([np.atleast_2d(x) for x in found])
            at = np.flatnonzero(sums)
            yield pa.record_batch({"at": at, "value": sums.ravel()[at]})

        found = encoded.mapInArrow(expect, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        sums = np.zeros((1 + states + size, states))
        sums.reshape(-1)[found["at"].astype(int)] = found["value"]
        start, move, emit = sums[0] + 0.1, sums[1 : 1 + states] + 0.1, sums[1 + states :] + 2 * usual[:, None] * states
        if len(found):
            model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    encoded.unpersist()
    return model


def score_texts(
    docs: DataFrame, training: DataFrame, states: int = STATES, turns: int = TURNS,
    symbol_words: int = SYMBOL_WORDS, carried_words: int = CARRIED_WORDS,
) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model learned from ``training``.

    Both have ``doc_id`` and ``text``.  Tokens are words between white space, A-Z as
    lower case, then one end for each text.  Returns ``doc_id``, ``text_key`` (a hash
    of the words), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (under smoothed word frequencies alone) and ``score``.

    Null and empty texts have only an end.  Rows that repeat an id and text are
    returned once each, with equal values.  Without training texts all
    words are unknown.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs, training = (d.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) for d in (docs, training))
    counts = _count_words(training).persist(StorageLevel.MEMORY_AND_DISK)
    vocabulary = _vocabulary(counts, symbol_words, carried_words)
    model = spark.sparkContext.broadcast(train_model(training, vocabulary, states, turns))
    carried = spark.sparkContext.broadcast(vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its task knows, and one for each of its words that isn't carried."""
        v = carried.value
        shares = np.log10(v.class_tokens + PSEUDO_COUNT * (v.class_words + 1))
        for batch in batches:
            for group in text_groups(batch.column(1)):
                words, hashes, classes, bounds = _tokens(group)
                symbols, n = _look_up(v, hashes, classes)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                of_class, known = symbols >= v.n_symbols - _CLASSES, np.log10(np.maximum(n, 0) + PSEUDO_COUNT)
                known[n < 0] = 0
                add = lambda values: np.bincount(row, values, minlength=len(bounds) - 1)
                ids, keys = batch.column(0).slice(group.first_row, len(bounds) - 1), text_keys(words)
                none = pa.nulls(len(ids), pa.int64())
                yield pa.record_batch({
                    "doc_id": ids, "text_key": keys, "word": none, "n": np.diff(bounds), "n_known": add(n > 0).astype(np.int64),
                    "base": add(known), "score": _log_likelihoods(model.value, symbols, bounds) / np.log(10) + add(of_class * (known - shares[classes])),
                })
                rare = np.flatnonzero(n < 0)
                pair, first, times = np.unique(hashes[rare] ^ mix(row[rare].astype(np.uint64)), return_index=True, return_counts=True)
                at = rare[first]
                zero = np.zeros(len(at))
                yield pa.record_batch({
                    "doc_id": ids.take(pa.array(row[at])), "text_key": keys[row[at]], "word": hashes[at].view(np.int64),
                    "n": times, "n_known": zero.astype(np.int64), "base": zero, "score": zero,
                })

    schema = "doc_id long, text_key long, word long, n long, n_known long, base double, score double"
    scored = docs.mapInArrow(score, schema).persist(StorageLevel.DISK_ONLY)
    seen = F.coalesce("c", F.lit(0))
    rare = (
        scored.where("word is not null").drop("n_known", "base", "score").distinct()
        .join(counts.select("word", F.col("n").alias("c")), "word", "left")
        .groupBy("doc_id", "text_key").agg(
            F.sum(F.col("n") * F.log10(seen + PSEUDO_COUNT)).alias("more"), F.sum(F.when(seen > 0, F.col("n"))).alias("more_known"),
        )
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_key") == F.col("r.text_key"))
    total = float(np.log10(vocabulary.n_tokens + PSEUDO_COUNT * (vocabulary.n_words + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return scored.where("word is null").alias("d").join(rare.alias("r"), same, "left").select(
        "d.doc_id", "d.text_key", F.col("d.n").alias("n_tokens"), (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("d.n") * total).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def score_documents(spark, data_dir: str) -> DataFrame:
    """Log probabilities of all texts of ``documents``, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    return score_texts(docs, docs.where(~out)).drop("text_key").withColumn("held_out", out)
