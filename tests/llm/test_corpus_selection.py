"""Search, resampling and line removal against plain Python on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from plateful.llm.filters import without
from plateful.llm.line_runs import LineRuns, drop_repeated_lines
from plateful.llm.ranked_search import Segment, search_documents
from plateful.llm.target_sampling import resample_like, word_run_buckets
from pyspark.sql import functions as F

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, score double, holder string, query int"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented words in lines, some shared; copies; null, empty, blank, long and non-ASCII texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéİK9", k=rng.randint(1, 5))) for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=12)) for _ in range(6)]
    texts = []
    for i in range(120):
        lines = [" ".join(rng.choices(words[: 20 + i * 2], k=rng.randint(1, 20))) for _ in range(rng.randint(1, 6))]
        lines.insert(rng.randrange(len(lines) + 1), rng.choice([f" \t{s.upper()} " for s in shared] + shared + ["", "short line"]))
        texts.append(rng.choice("\n;").join(lines))
    texts += texts[:7] * 5 + [None, None, "", "\n", " \n\t\n", "...", "x" * 70_000, " ".join(rng.choices(words, k=9000)), shared[0] + "\n" + shared[0]]
    return [(i * 3 % 1009, text, 0.5, "h", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def queries(rows):
    return [("q1", rows[3][1][:200]), ("q2", rows[3][1][:200]), ("q3", "never-seen"), ("q4", None), ("q5", ""), (None, "é é e " + rows[40][1])]


def _ranked(rows, queries, top):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(key, Counter(word.findall(_lower(text)))) for key, text, *_ in rows]
    counts = [(key, c, c.total()) for key, c in counts if c]
    n_docs, n_words = len(counts), sum(n for *_, n in counts)
    holders = Counter(term for _, c, _ in counts for term in c)
    found = set()
    for query, text in queries:
        scores = []
        for key, c, n in counts:
            size = 75 + 25 * n * n_docs // n_words
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * size))
                for t in word.findall(_lower(text)) if t in c
            ), key))
        found |= {(query, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top]) if score < 0}
    return found


@pytest.mark.parametrize("top", [1, 20, 500])
def test_search_matches_scoring_every_document(spark, docs, rows, queries, top, monkeypatch):
    monkeypatch.setattr("plateful.llm.ranked_search.QUERIES", 4)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    found = search_documents(docs, asked, top=top).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _ranked(rows, queries, top)


def test_search_of_empty_tables(spark, docs, queries):
    asked = spark.createDataFrame(queries, "item_id string, text string")
    assert search_documents(docs.limit(0), asked).count() == 0
    none = search_documents(docs, asked.limit(0))
    assert none.count() == 0 and none.columns == ["item_id", "rank", "doc_id", "score"]


def test_best_positions_stop_before_the_lists_end():
    """Two long lists with a clear winner: only the heads are read, and equal scores go by order."""
    n = 100_000
    docs = np.tile(np.arange(n), 2)
    impacts = np.concatenate([np.arange(n)[::-1] + 1, np.full(n, 7)])
    segment = Segment(docs, np.repeat([0, 1], n), impacts, np.arange(n), 2)
    read = []
    scores = segment._scores
    segment._scores = lambda places, *rest: read.append(len(places)) or scores(places, *rest)
    places, best = segment.best(np.array([0, 1]), np.array([1, 1]), 3)
    assert list(places) == [0, 1, 2] and list(best) == [n + 7, n + 6, n + 5]
    assert sum(read) < 100


def _run_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_word_runs_of_long_texts(rows, monkeypatch):
    monkeypatch.setattr("plateful.llm.target_sampling._STRETCH", 50)
    for _, text, *_ in rows:
        n, buckets = word_run_buckets(text)
        assert (n, sorted(_run_buckets(text)[1])) == (_run_buckets(text)[0], list(buckets))


def test_resampling_matches_plain_gains(spark, docs, rows):
    target = [rows[5][1], rows[9][1], None, ""]
    found = {r["doc_id"]: r for r in resample_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()}
    described = {key: _run_buckets(text) for key, text, *_ in rows}
    s = Counter(b for _, buckets in described.values() for b in buckets)
    t = Counter(b for text in target for b in _run_buckets(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    scores = {}
    for key, (_, buckets) in described.items():
        h = int(sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        scores[key] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (found[key]["n_features"], found[key]["weight"], found[key]["score"]) == (len(buckets), weight, scores[key])
    enough = sorted((key for key in described if described[key][0] >= 20), key=lambda key: (-scores[key], key))
    drawn = {key: rank + 1 for rank, key in enumerate(enough[: 30 * len(enough) // 100])}
    assert drawn and {key: r["rank"] for key, r in found.items() if r["rank"]} == drawn


def test_resampling_of_empty_and_repeated_rows(spark, docs):
    target = docs.select("text").limit(2)
    assert resample_like(docs.limit(0), target).count() == 0
    twice = resample_like(docs.union(docs), target.limit(0), percent=100).where("rank is not null")
    assert twice.count() == twice.select("rank").distinct().count() == 2 * twice.select("doc_id").distinct().count()


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines_match_plain_counting(docs, rows, batches):
    def key(line):
        return _lower(line.strip(" \t\n\x0b\x0c\r"))

    held = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    keeper = {line: max(ids) for line, ids in held.items() if len(line) >= 20 and len(ids) >= 3}
    assert keeper
    found = drop_repeated_lines(docs, batches=batches)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped", "kept_text"]
    found = {r["doc_id"]: r for r in found.collect()}
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), doc) == doc]
        assert (found[doc]["n_lines"], found[doc]["n_dropped"], found[doc]["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_repeated_lines_of_empty_tables_and_null_ids(spark, docs):
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    line = "the same line in every document"
    some = spark.createDataFrame([(None, line), (None, line), (4, line), (4, line + "\nmore"), (2, "x")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["kept_text"]) for r in drop_repeated_lines(some).collect())
    assert found == [(0, ""), (0, ""), (2, "x"), (4, line), (4, line + "\nmore")]


def test_runs_are_merged_by_level_and_leave_settled_lines_out(spark):
    runs = LineRuns(spark, min_docs=2, fanout=3)
    for batch in range(7):
        ids = spark.range(2).select((F.lit(100 - batch) - F.col("id")).alias("holder"))
        runs.add(ids.select(F.lit(1).alias("line"), F.lit(1).alias("check"), "holder"))
    assert sorted(run.level for run in runs.runs) == [0, 1, 1]
    assert sum(spark.table(run.table).count() for run in runs.runs) == 1
    assert [tuple(r) for r in runs.repeated().collect()] == [(1, 1, 2, 100)]
    runs.close()
    assert not runs.runs


def test_rows_that_stay_are_not_shuffled(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("if(id = 501, null, id) AS doc_id", "concat('text ', id) AS text")
    gone = spark.range(0, 1000, 2).selectExpr("id AS doc_id").union(spark.createDataFrame([(None,), (4,)], "doc_id long"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [r["text"] for r in without(rows, gone).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == [f"text {i}" for i in range(1, 1000, 2)]  # a shuffle would change their order
