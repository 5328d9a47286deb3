"""Ranked lexical search: the best documents for each of a set of query texts.

A term weighs more the fewer documents hold it, and counts more in a document that
repeats it and is short.  What a term adds to a document's score is its impact there.

``search_documents`` reads each text once and writes down which query terms it holds.
Tasks then cut these rows into segments.  A segment has an impact list for each term,
highest first, and is searched by best positions: a document met in any list is looked
up in all the others at once, which may fill gaps further down in them.  Each list is
seen without a gap up to its best position, so no unseen document can add more than the
impact that follows.  The search of a segment ends when the sum of these impacts is
below the score of the last document to return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.llm.words import ALPHANUMERIC, row_of, split_words, text_groups
from plateful.runtime import scratch_path
from plateful.sources.tables import read_table

TOP = 20
# Queries answered by one pass over the documents: their terms go to every task.
QUERIES = 4096
# A segment is closed once it holds so many (document, term) pairs.
SEGMENT_PAIRS = 1 << 21
# The first read goes so deep into each list; every further one twice as deep.
_FIRST_READ = 32


def _term_table(docs: DataFrame, id_col: str, text_col: str, terms: np.ndarray) -> DataFrame:
    """``id``, ``length`` in terms, and ``terms`` with their ``uses``, for the documents with a term.

    ``terms`` are places in the given sorted hashes.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                places = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[places] == words.hashes
                pairs, uses = np.unique(row_of(words.bounds)[known] * len(terms) + places[known], return_counts=True)
                lengths = np.diff(words.bounds)
                bounds = np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(terms)).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0).slice(texts.first_row, len(lengths)), pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(bounds, pa.array(pairs % len(terms), pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(uses, pa.int32())),
                ], names=["id", "length", "terms", "uses"]).filter(pa.array(lengths > 0))

    path = scratch_path(docs.sparkSession, "query_terms")
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, length long, terms array<int>, uses array<int>"
    docs.select(id_col, text_col).mapInArrow(find, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _holders(table: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term: a task passes on one number for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        yield pa.record_batch({"term": np.flatnonzero(held), "n": held[held > 0]})

    found = table.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(terms, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return total


class Segment:
    """Impact lists over some documents, which are known by their place.

    ``docs``, ``terms`` and ``impacts`` describe the (document, term) pairs; ``order`` gives
    each document's rank among those of equal score.
    """

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, order: np.ndarray, n_terms: int):
        self.order, self.size = order, len(order)
        keys = terms.astype(np.int64) * self.size + docs
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.impacts = keys[by_key], impacts[by_key]
        by_impact = np.lexsort((-self.impacts, self.keys // max(self.size, 1)))
        self.listed_docs, self.listed_impacts = self.keys[by_impact] % max(self.size, 1), self.impacts[by_impact]
        self.bounds = np.searchsorted(self.keys, np.arange(n_terms + 1) * self.size)

    def _scores(self, docs: np.ndarray, terms: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """The documents' scores, by direct access to every list."""
        wanted = terms[:, None] * self.size + docs
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (np.where(self.keys[places] == wanted, self.impacts[places], 0) * repeats[:, None]).sum(axis=0)

    def best(self, terms: np.ndarray, repeats: np.ndarray, top: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``top`` documents, best first, of those that score ``least`` or more."""
        lists = [(self.listed_docs[a:b], self.listed_impacts[a:b]) for a, b in zip(self.bounds[terms], self.bounds[terms + 1])]
        seen = np.zeros(self.size, bool)
        positions = [0] * len(lists)
        docs, scores, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), _FIRST_READ
        while True:
            bound = 0
            for i, (listed, impacts) in enumerate(lists):
                at = positions[i]
                while at < len(listed) and seen[listed[at]]:
                    ahead = seen[listed[at : at + depth]]
                    at += len(ahead) if ahead.all() else int(ahead.argmin())
                positions[i] = at
                if at < len(listed):
                    bound += int(impacts[at]) * int(repeats[i])
            if bound < least:
                return docs, scores
            read = np.unique(np.concatenate([listed[at : at + depth] for (listed, _), at in zip(lists, positions)]))
            read = read[~seen[read]]
            seen[read] = True
            found = self._scores(read, terms, repeats)
            docs, scores = np.concatenate([docs, read[found >= least]]), np.concatenate([scores, found[found >= least]])
            first = np.lexsort((self.order[docs], -scores))[:top]
            docs, scores = docs[first], scores[first]
            if len(docs) == top:
                least = max(least, int(scores[-1]))
            depth *= 2


def _search(
    table: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_words: int, top: int
) -> DataFrame:
    """``query`` (its place), ``id`` and ``score`` of the best documents of each segment."""

    def segment(rows: pa.Table) -> tuple[Segment, pa.ChunkedArray]:
        rows = rows.combine_chunks()
        terms, uses = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
        docs = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy())
        # Python integers, as the product may go beyond 64 bits.
        sizes = np.array([75 + 25 * n * n_docs // n_words for n in rows["length"].to_pylist()], np.int64)
        impacts = weights[terms] * (1_000_000_000 * uses // (1000 * uses + 12 * sizes[docs]))
        order = np.empty(len(rows), np.int64)
        order[pc.sort_indices(rows["id"], null_placement="at_end").to_numpy()] = np.arange(len(rows))
        return Segment(docs, terms, impacts, order, len(weights)), rows["id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best scores of this task's earlier segments: later ones need not go below.
        best = [np.zeros(0, np.int64)] * len(queries)
        held, pairs = [], 0

        def results() -> Iterator[pa.RecordBatch]:
            lists, ids = segment(pa.Table.from_batches(held))
            for i, (terms, repeats) in enumerate(queries):
                least = int(best[i][-1]) if len(best[i]) == top else 1
                docs, scores = lists.best(terms, repeats, top, least)
                if len(docs):
                    best[i] = np.sort(np.concatenate([best[i], scores]))[::-1][:top]
                    yield pa.record_batch(
                        [pa.array(np.full(len(docs), i), pa.int32()), ids.take(pa.array(docs)).combine_chunks(), pa.array(scores)],
                        names=["query", "id", "score"],
                    )

        for batch in batches:
            held.append(batch)
            pairs += len(batch.column(2).flatten())
            if pairs >= SEGMENT_PAIRS:
                yield from results()
                held, pairs = [], 0
        if pairs:
            yield from results()

    return table.mapInArrow(search, f"query int, id {dict(table.dtypes)['id']}, score long")


def search_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
    query_text_col: str = "text", top: int = TOP,
) -> DataFrame:
    """The ``top`` best documents for each row of ``queries``: its id, ``rank`` from 1, the document's id, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    A term's score counts as often as the query repeats it.  Documents that share no
    weighty term with the query score 0 and aren't returned; of equal scores the smaller
    id comes first, null last.

    Texts without a term, null ones among them, match nothing and don't count as documents.
    Rows that repeat an id are documents, or queries, of their own.  Queries pass through
    the driver in blocks of ``QUERIES``, and each block reads the documents again.
    """
    names = {"query_id": query_id_col, "rank": "rank", "id": id_col, "score": "score"}
    kinds = {"query_id": queries.schema[query_id_col].dataType, "id": docs.schema[id_col].dataType}
    answers = []
    asked = queries.select(query_id_col, query_text_col).where(F.col(query_text_col).isNotNull())
    for block in batched(asked.toLocalIterator(), QUERIES):
        words = [np.concatenate([split_words(t, ALPHANUMERIC).hashes for t in text_groups(pa.array([row[1]]))]) for row in block]
        terms = np.unique(np.concatenate(words))
        if not len(terms):
            continue
        table = _term_table(docs, id_col, text_col, terms)
        size = table.agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
        weights = np.array([math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * int(n) + 1))) for n in _holders(table, len(terms))], np.int64)
        asked_terms = []
        for hashes in words:
            found, repeats = np.unique(np.searchsorted(terms, hashes), return_counts=True)
            # Lists of terms without weight can't add to a score.
            asked_terms.append((found[weights[found] > 0], repeats[weights[found] > 0]))
        found = _search(table, asked_terms, weights, size["docs"], size["words"], top)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = docs.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query int, query_id {kinds['query_id'].simpleString()}")
        answers.append(ranked.join(F.broadcast(ids), "query").select(*names))
    if not answers:
        kind = f"query_id {kinds['query_id'].simpleString()}, rank int, id {kinds['id'].simpleString()}, score long"
        answers = [docs.sparkSession.createDataFrame([], kind)]
    return reduce(DataFrame.union, answers).toDF(*names.values())


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ``documents`` that best match each ``benchmark`` item, for a look at what training data knows of it."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
