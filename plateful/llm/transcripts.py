"""Chat formatting: recovering who speaks in plain transcripts.

Transcripts mark speakers in many ways ("User:", "### Assistant", a name, or only a
blank line).  A hidden Markov model reads a transcript line by line.  Its states
say which role speaks and whether the line begins a turn; it sees what kind of
speaker marker a line has, whether a blank line precedes it, and its length.
Viterbi decoding recovers the roles, and turns are then rendered in one form.
What looks like a marker is removed only where a turn begins and it names the speaker.

The model starts from what markers usually mean and is refitted on the
transcripts themselves: tasks count decoded states, Spark adds the counts up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
ROUNDS = 2
#: What speakers are often called.
NAMES = {
    "system": {"system", "instructions", "context"},
    "user": {"user", "human", "customer", "q", "question", "prompt", "me", "client"},
    "assistant": {"assistant", "ai", "bot", "a", "answer", "response", "agent", "model"},
}
_MARKER = re.compile(r"\s*(?:(?:#{1,4}|[-*>]{1,3})\s*|[\[(<*]{1,2})?([^\W\d_][\w .'-]{0,24}?)[\])>*]{0,2}\s*(?::|-{1,2}>|\]:?)[\])>*]{0,2}(?:\s+|$)")
_HEADING = re.compile(r"\s*#{2,4}\s*([A-Za-z]+)\s*$")
# Kinds of marker: none, one for each role's names, the first and second unknown name of a transcript, further ones.
_KINDS = 7
_LENGTHS = 4


class Model(NamedTuple):
    """Log chances: the first state, state after state, and for each state the marker kind,
    a blank line before, and the length.  State 2r begins a turn of role r, 2r+1 continues it."""

    start: np.ndarray
    move: np.ndarray
    marker: np.ndarray
    blank: np.ndarray
    length: np.ndarray


def _model(start, move, marker, blank, length) -> Model:
    share = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    # A turn goes on only within its own role.
    allowed = np.array([[b % 2 == 0 or a // 2 == b // 2 for b in range(6)] for a in range(6)])
    return Model(share(start), share(np.where(allowed, move, 0) + 1e-9), share(marker), share(blank), share(length))


def _usual_counts() -> list[np.ndarray]:
    """Where training starts: roles alternate, begin with a marker, and use their own names."""
    start = np.array([30, 0.01, 60, 0.01, 5, 0.01])
    move = np.full((6, 6), 0.5)
    for role in range(3):
        for state in (2 * role, 2 * role + 1):
            move[state, 2 * role + 1] = 40
            move[state, 4 if role != 2 else 2] = 40
    marker = np.full((6, _KINDS), 0.5)
    for role in range(3):
        marker[2 * role] = [15, 1, 1, 1, 2, 2, 2]
        marker[2 * role, 1 + role] = 200
        marker[2 * role + 1] = [200, 0.2, 0.2, 0.2, 0.5, 0.5, 4]
    marker[2, 4], marker[4, 5] = 30, 30
    blank = np.array([[30, 30], [50, 2]] * 3, float)
    return [start, move, marker, blank, np.ones((6, _LENGTHS))]


class Line(NamedTuple):
    """A line with words: its text, what the model sees, the name in its marker, the
    text after the marker, and the blank lines before it."""

    text: str
    marker: int
    blank: int
    length: int
    name: str
    rest: str
    gap: list[str]


def _lines(text: str) -> list[Line]:
    lines, gap, unknown = [], [], {}
    for raw in re.split(r"\r\n|\r|\n", text):
        if not raw.strip():
            gap.append(raw)
            continue
        found, kind, name = _HEADING.match(raw) or _MARKER.match(raw), 0, ""
        if found:
            name = found[1].strip().lower()
            kind = next((1 + i for i, role in enumerate(ROLES) if name in NAMES[role]), 0)
            if not kind:
                kind = 4 + min(unknown.setdefault(name, len(unknown)), 2)
        rest = raw[found.end() :] if found else raw
        lines.append(Line(raw, kind, int(bool(gap)), min(len(raw) // 60, _LENGTHS - 1), name, rest, gap))
        gap = []
    # Where user and assistant have usual names, other words before a colon are text.
    if {2, 3} <= {line.marker for line in lines}:
        lines = [line._replace(marker=0, name="") if line.marker > len(ROLES) else line for line in lines]
    return lines


def _decode(model: Model, lines: list[Line]) -> list[int]:
    """The most likely states, by Viterbi."""
    marker, blank, length = (np.array([line[i] for line in lines]) for i in (1, 2, 3))
    seen = model.blank[:, blank] + model.length[:, length]
    if marker.any():  # a transcript without any markers says nothing by their absence
        seen = seen + model.marker[:, marker]
    score, came = model.start + seen[:, 0], []
    for at in range(1, len(lines)):
        ways = score[:, None] + model.move
        came.append(ways.argmax(axis=0))
        score = ways.max(axis=0) + seen[:, at]
    states = [int(score.argmax())]
    for back in reversed(came):
        states.append(int(back[states[-1]]))
    return states[::-1]


def fit_transcripts(transcripts: DataFrame, rounds: int = ROUNDS) -> Model:
    """Refits the model to all ``text`` values, by counting decoded states."""
    usual = _usual_counts()
    shapes, sizes = [u.shape for u in usual], np.cumsum([0, *(u.size for u in usual)])
    model = _model(*usual)
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros(s) for s in shapes]
            for batch in batches:
                for text in batch.column(0):
                    lines = _lines(text.as_py() or "")
                    if not lines:
                        continue
                    states = np.array(_decode(model, lines))
                    sums[0][states[0]] += 1
                    np.add.at(sums[1], (states[:-1], states[1:]), 1)
                    for part, field in ((2, 1), (3, 2), (4, 3)):
                        np.add.at(sums[part], (states, np.array([line[field] for line in lines])), 1)
            yield pa.record_batch({"at": np.arange(sizes[-1]), "n": np.concatenate([s.ravel() for s in sums])})

        found = transcripts.select(F.col("text").cast("string")).mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(sizes[-1])
        total[found["at"].astype(int)] = found["n"]
        # The usual counts keep their say: as much as a fifth of what was counted.
        parts = [t.reshape(s) for t, s in zip(np.split(total, sizes[1:-1]), shapes)]
        model = _model(*[u * max(1.0, p.sum() / 5 / u.sum()) + p for u, p in zip(usual, parts)])
    return model


def _turns(lines: list[Line], states: list[int]) -> list[dict]:
    """The turns of decoded lines: ``role`` and ``text``.

    A usual name is a speaker's.  Another name is one if its role first speaks under it, and
    if all roles, two or more, first speak under a name; otherwise it may be any words
    before a colon.
    """
    begins = [at == 0 or state % 2 == 0 for at, state in enumerate(states)]
    first: dict[int, str] = {}
    for line, state, begin in zip(lines, states, begins):
        if begin:
            first.setdefault(state // 2, line.name)
    named = len(first) > 1 and all(first.values())
    turns: list[dict] = []
    for line, state, begin in zip(lines, states, begins):
        if begin:
            speaker = 1 <= line.marker <= len(ROLES) or (named and line.name == first[state // 2])
            turns.append({"role": ROLES[state // 2], "text": [line.rest if speaker else line.text]})
        else:
            # Blank lines between a marker of its own line and the text aren't part of the turn.
            turns[-1]["text"] += [*(line.gap if any(turns[-1]["text"]) else []), line.text]
    return [t | {"text": re.sub(r"<\|(im_start|im_end)\|>", r"< |\1|>", "\n".join(t["text"]).strip("\n"))} for t in turns]


def render(turns: list[dict]) -> str:
    """The canonical form: each turn between ``<|im_start|>role`` and ``<|im_end|>``."""
    return "".join(f"<|im_start|>{t['role']}\n{t['text']}<|im_end|>\n" for t in turns)


def format_transcripts(transcripts: DataFrame, model: Model | None = None) -> DataFrame:
    """``transcripts`` with ``turns`` (``role`` and ``text`` of each) and ``chat``, their canonical rendering.

    ``text`` is a plain transcript; its speaker markers are removed and its lines kept,
    with the blank ones inside a turn.  Marks of
    the canonical form inside a turn are broken by a space, so that they can't be
    taken for turns.  Null, empty and blank texts have no turns and an empty
    rendering.  All rows and other columns stay; columns named ``turns`` or ``chat`` are
    replaced.
    """
    transcripts = transcripts.drop("turns", "chat")
    model = model or fit_transcripts(transcripts)
    at = transcripts.columns.index("text")
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(at):
                lines = _lines(text.as_py() or "")
                found.append(_turns(lines, _decode(model, lines)) if lines else [])
            yield pa.record_batch(
                [*batch.columns, pa.array(found, turn), pa.array([render(t) for t in found], pa.string())],
                names=[*batch.schema.names, "turns", "chat"],
            )

    schema = transcripts.withColumns({"turns": F.lit(None).cast("array<struct<role:string,text:string>>"), "chat": F.lit("")}).schema
    return transcripts.mapInArrow(parse, schema)
