"""Quality rules by line labelling: a chain model marks each line as content or boilerplate.

Every line of a text gets a few features.  A linear-chain conditional random
field, which knows that neighbouring lines tend to be of one kind, labels the
whole sequence by Viterbi decoding.  A document stays if enough of its words lie
in content lines.  Simple counts of the text reject the plainest failures first.

No lines are labelled by hand: in training, the lines of good documents are
content and those of bad ones boilerplate; then the model relabels the lines of
the bad documents, which may begin well, and is fitted again.  Whole texts are
used: tasks add up the slopes of their lines, and Spark's driver takes the steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateful.llm.measures import CHARACTERS, DIGITS, PUNCTUATION, STOPS, SYMBOLS, UPPER, count_in, repeated_words, repeats_near
from plateful.llm.words import SPACED_EXACT, Texts, Words, byte_table, mix, row_of, split_words, text_groups
from plateful.sources.tables import read_table

TRAINING_DOCS = 1000
LINES_PER_TASK = 50_000
MIN_CONTENT = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_LINES = byte_table(b"\n", lower=False)
_PLAIN = 10


class Lines(NamedTuple):
    """The lines that hold a word: each row's bounds among them, their word counts,
    whether an earlier line of the text equals them, and their features."""

    bounds: np.ndarray
    n_words: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def _lines(texts: Texts, words: Words) -> Lines:
    found = split_words(texts, _LINES)
    first, last = np.searchsorted(words.starts, found.starts), np.searchsorted(words.starts, found.ends)
    kept = last > first
    starts, ends, first, last = found.starts[kept], found.ends[kept], first[kept], last[kept]
    row = row_of(found.bounds)[kept]
    bounds = np.searchsorted(row, np.arange(len(found.bounds)))
    repeated = np.ones(len(row), bool)
    repeated[np.unique(found.hashes[kept] ^ mix(row.astype(np.uint64)), return_index=True)[1]] = False

    # Shares are taken as if a line went on for a few plain words, so short lines vary less.
    n, data, sizes = last - first, texts.data, words.ends - words.starts
    total = count_in(sizes, first, last) + 6 * _PLAIN
    tails = data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    of_bytes = [np.sqrt(count_in(t[data], starts, ends) / total) for t in (UPPER, DIGITS, SYMBOLS, PUNCTUATION)]
    of_words = [np.sqrt(count_in(m, first, last) / (n + _PLAIN)) for m in (
        SYMBOLS[tails], STOPS[tails], repeats_near(words), sizes <= 3, sizes >= 12,
    )]
    features = np.stack([np.ones(len(n)), np.log(total / (n + _PLAIN)) - 1.8, *of_bytes, *of_words, repeated.astype(float)], axis=1)
    return Lines(bounds, n, repeated, features)


@dataclass(frozen=True)
class LineModel:
    """``emit`` scores a line as boilerplate against content; ``move[i, j]`` scores kind j after kind i (1: boilerplate)."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The most likely kinds of all lines, by Viterbi for each row."""
        (stay, leave), (back, keep) = self.move.tolist()
        scores, kinds = (features @ self.emit).tolist(), np.zeros(len(features), bool)
        for row in range(len(bounds) - 1):
            start, stop = int(bounds[row]), int(bounds[row + 1])
            if start == stop:
                continue
            content, other, came = 0.0, scores[start], []
            for score in scores[start + 1 : stop]:
                to_content, to_other = other + back > content + stay, other + keep > content + leave
                came.append((to_content, to_other))
                content, other = (
                    other + back if to_content else content + stay,
                    (other + keep if to_other else content + leave) + score,
                )
            kind = other > content
            kinds[stop - 1] = kind
            for at in range(stop - 2, start - 1, -1):
                kind = came[at - start][kind]
                kinds[at] = kind
        return kinds


def _messages(factors: np.ndarray) -> np.ndarray:
    """For a chain of 2x2 factors, the normalized row (1, 1) times the first n of them, for each n from 1.

    The chain is cut into stretches whose products are taken side by side.
    """
    n = len(factors)
    size = int(np.ceil(np.sqrt(n)))
    padded = np.concatenate([factors, np.tile(np.eye(2), (-n % size, 1, 1))]).reshape(-1, size, 2, 2)
    across = np.empty_like(padded)
    now = np.tile(np.eye(2), (len(padded), 1, 1))
    for at in range(size):
        now = now @ padded[:, at]
        now /= now.max(axis=(1, 2), keepdims=True)
        across[:, at] = now
    before, row = np.empty((len(padded), 2)), np.full(2, 0.5)
    for i, whole in enumerate(across[:, -1]):
        before[i] = row
        row = row @ whole
        row /= row.sum()
    out = np.einsum("ri,rsij->rsj", before, across).reshape(-1, 2)[:n]
    return out / out.sum(axis=1, keepdims=True)


def _slope(model: LineModel, x: np.ndarray, y: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The slope of the log likelihood of kinds ``y`` by ``emit`` and ``move``, summed over all
    lines; ``first`` tells where texts begin."""
    score = x @ model.emit
    emitted = np.exp(np.stack([-np.maximum(score, 0), np.minimum(score, 0)], axis=1))
    move = np.exp(model.move - model.move.max())
    # A text's first line doesn't depend on the line before.
    links = np.where(first[:, None, None], 1.0, move)
    ahead = _messages(links * emitted[:, None, :])
    # Backwards, the factor after a line joins it to the next; the last line has none.
    onward = np.concatenate([links[1:] * emitted[1:, None, :], np.ones((1, 2, 2))])
    behind = _messages(onward[::-1].transpose(0, 2, 1))[::-1]
    both = ahead * behind
    expected = both[:, 1] / both.sum(axis=1)
    inner = np.flatnonzero(~first[1:])
    pairs = ahead[inner][:, :, None] * onward[inner] * behind[inner + 1][:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    moved = np.bincount(2 * y[inner] + y[inner + 1], minlength=4)
    return np.concatenate([(y - expected) @ x, moved - pairs.sum(axis=0).ravel()])


def _packed(*arrays: np.ndarray) -> pa.RecordBatch:
    """A row of features, kinds and bounds of a group of texts."""
    return pa.record_batch([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=["x", "bad", "bounds"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for x, bad, bounds in zip(*batch.columns):
        features = np.frombuffer(x.as_buffer(), np.float32).reshape(-1, 12).astype(float)
        yield features, np.frombuffer(bad.as_buffer(), bool), np.frombuffer(bounds.as_buffer(), np.int64)


def _fit(lines: DataFrame, n_lines: int, start: LineModel | None = None, penalty: float = 1e-3, passes: int = 20) -> LineModel:
    """Maximum likelihood by Newton steps over all ``lines``: rows of features, kinds and texts' bounds.

    One pass gives the slope, and how it changes with each of the 16 parameters.
    """
    size, tiny, reach, last = 12, 1e-4, 4.0, np.inf
    theta = np.concatenate([start.emit, start.move.ravel()]) if start else np.zeros(size + 4)
    for _ in range(passes):
        points = theta + tiny * np.eye(size + 5, size + 4, -1)
        models = [LineModel(point[:size], point[size:].reshape(2, 2)) for point in points]

        def add(batches: Iterator[pa.RecordBatch], models=models) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(models), size + 4))
            for batch in batches:
                for x, bad, bounds in _unpacked(batch):
                    starts = np.zeros(len(x), bool)
                    starts[bounds[:-1][np.diff(bounds) > 0]] = True
                    total += [_slope(model, x, bad.astype(np.int64), starts) for model in models]
            yield pa.record_batch({"slopes": pa.array([total.ravel().tolist()])})

        parts = lines.mapInArrow(add, "slopes array<double>").toArrow()["slopes"].to_pylist()
        slopes = np.sum(parts, axis=0).reshape(points.shape) / n_lines - penalty * points
        steepest = np.abs(slopes[0]).max()
        if steepest < 1e-6:
            break
        # Far from the top a full step may lead too far: after one that did, steps are shorter.
        reach, last = (reach / 2 if steepest > last else reach), steepest
        bend = (slopes[1:] - slopes[0]) / tiny
        step = np.linalg.solve(-(bend + bend.T) / 2, slopes[0])
        theta = theta + step * min(1.0, reach / np.abs(step).max())
    return LineModel(theta[:size], theta[size:].reshape(2, 2))


def fit_lines(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineModel:
    """Fits the line model to a sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  At most ``max_docs`` documents
    of each quality are used, chosen by a hash of their ids, with all their lines.
    Without labelled documents every line counts as content.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", (F.col("quality") == 0).alias("bad"))
    chosen = [marked.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for kind in ("bad", "not bad")]
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each group of texts: its lines' features, whether their documents are bad, and the texts' bounds."""
        for batch in batches:
            for texts in text_groups(batch.column(1)):
                lines = _lines(texts, split_words(texts, SPACED_EXACT))
                n = np.diff(lines.bounds)
                if n.sum():
                    bad = np.repeat(batch.column(0).slice(texts.first_row, len(n)).to_numpy(zero_copy_only=False).astype(bool), n)
                    yield _packed(lines.features.astype(np.float32), bad, lines.bounds.astype(np.int64))

    schema = "x binary, bad binary, bounds binary"
    lines = sample.select("bad", "text").mapInArrow(measure, schema).persist(StorageLevel.MEMORY_AND_DISK)
    n_lines = lines.agg(F.sum(F.length("bad"))).first()[0]
    if not n_lines:
        lines.unpersist()
        return LineModel(np.array([-1.0] + [0.0] * 11), np.zeros((2, 2)))
    # The sample is small, and each pass is a job: a few tasks do.
    few = lines.coalesce(-(-n_lines // LINES_PER_TASK))
    begun = _fit(few, n_lines)

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, bad, bounds in _unpacked(batch):
                yield _packed(x.astype(np.float32), bad & begun.decode(x, bounds), bounds)

    relabelled = few.mapInArrow(relabel, schema).persist(StorageLevel.MEMORY_AND_DISK)
    model = _fit(relabelled, n_lines, begun)
    relabelled.unpersist()
    lines.unpersist()
    return model


def apply_line_rules(docs: DataFrame, model: LineModel, min_content: float = MIN_CONTENT) -> DataFrame:
    """``docs`` with word and line counts, ``content_share`` and the verdict ``kept``.

    Words are runs without white space, compared as written.  Adds ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    8-word runs that the text has twice or more), ``base_failed`` (fewer than 20 words,
    or more than 30% repeated), ``content_share`` and ``kept``.

    Null, empty and blank texts have no words and are not kept.  All rows and
    other columns stay; columns with the names above are replaced.
    """
    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"
    names = [part.split()[0] for part in added.split(", ")]
    docs = docs.drop(*names)
    at = docs.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(at)):
                words = split_words(texts, SPACED_EXACT)
                lines = _lines(texts, words)
                first, last = words.bounds[:-1], words.bounds[1:]
                n = last - first
                chars = np.zeros(len(texts.data) + 1, np.int64)
                np.cumsum(CHARACTERS[texts.data], out=chars[1:])
                repeated = count_in(repeated_words(words, 8), first, last)
                content = np.where(model.decode(lines.features, lines.bounds), 0, lines.n_words)
                share = count_in(content, lines.bounds[:-1], lines.bounds[1:]) / np.maximum(n, 1)
                failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
                values = [
                    n, count_in(chars[words.ends] - chars[words.starts], first, last),
                    count_in(SYMBOLS[texts.data], texts.bounds[:-1], texts.bounds[1:]),
                    count_in(lines.repeated, lines.bounds[:-1], lines.bounds[1:]), repeated, failed, share, ~failed & (share >= min_content),
                ]
                rows = batch.slice(texts.first_row, len(n))
                yield pa.record_batch([*rows.columns, *map(pa.array, values)], names=[*batch.schema.names, *names])

    schema = StructType(list(docs.schema))
    for part in added.split(", "):
        schema = schema.add(*part.split())
    return docs.mapInArrow(label, schema)


def line_rules_on_documents(spark, data_dir: str) -> DataFrame:
    """Which texts of ``documents`` the line rules keep, with the counts behind it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_line_rules(docs, fit_lines(docs, read_table(spark, data_dir, "labels"))).drop("text")
