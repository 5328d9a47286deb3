"""Mixing sources to target weights, to the exact word.

Every document gets a hash-random key.  Within each source the documents are
taken in the order of their keys until the source's budget is used up, after as
many whole epochs as the budget allows.  The cut is found by prefix sums in two
steps, over ranges of keys and then inside the one range that holds the cut, so
no source is ever sorted as a whole, and a source may hold most of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateful.operators.dense_ids import number_rows
from plateful.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
_RANGE_BITS = 12
_DEALS = 64
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``, a row for each source.

    Sources in code point order, null last, weigh ``weights`` in turn, and share
    ``share`` times the sum of all sizes.  No target exceeds ``max_epochs`` times
    its source; what is above goes to the others by weight.
    """
    if share > max_epochs:
        raise ValueError("the share can't exceed the number of epochs")
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], "rank")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.element_at(turn, (F.col("rank") - 1) % len(weights) + 1)).drop("rank").persist()
    most = F.col("source_size") * max_epochs
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    # Raising the level closes further sources; it is right when it closes no more.
    level, closed = 0.0, -1
    while True:
        full = most <= F.col("weight") * level
        n, used, left = ranked.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == closed or not left:
            break
        level, closed = max(level, (total - used) / left), n
    return ranked.withColumn("target", F.least(most, F.col("weight") * level) if left else most).drop("weight")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = 0,
) -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the number of words (runs without white space; 0 for null and
    empty texts), ``taken`` how many words the mix takes from the document,
    repeats counted: a document in the mix twice counts double, and the one at
    the cut counts in part.  Each source's taken words equal its target, rounded.

    A null source is a source.  Rows that repeat an id share a key; where the
    cut meets them, each gives its part.  Columns of ``docs`` named like a new
    one are replaced.  The same rows and seed give the same mix.
    """
    new = ["size", "source_size", "target", "taken"]
    # The columns go by other names until the end, so theirs can't clash with those used here.
    given = {name: f"column_{place}" for place, name in enumerate(docs.columns)}
    keyed = docs.toDF(*given.values()).withColumns({
        "size": F.coalesce(F.regexp_count(F.col(given[text_col]), F.lit(_WORD)), F.lit(0)).cast("long"),
        "key": F.xxhash64(F.col(given[id_col]), F.lit(seed)),
    })
    part = F.shiftright("key", 64 - _RANGE_BITS).alias("part")
    rows = keyed.select(F.col(given[source_col]).alias("source"), "key", "size").persist(StorageLevel.MEMORY_AND_DISK)
    parts = rows.groupBy("source", part).agg(F.sum("size").alias("words")).persist(StorageLevel.MEMORY_AND_DISK)
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    targets = targets.withColumn("epochs", F.floor(budget / size)).withColumn("rest", budget - F.col("epochs") * size)

    def crossing(sums: DataFrame, order: str, rest: str) -> DataFrame:
        """The row of each source where the running sum of its words reaches ``rest``."""
        running = F.sum("words").over(Window.partitionBy("source").orderBy(order)) - F.col("words")
        return sums.withColumn("before", running).where(f"before < {rest} and {rest} <= before + words")

    same = F.col("t.source").eqNullSafe(F.col("p.source"))
    ranges = crossing(parts.alias("p").join(targets.alias("t"), same).select("p.*", "t.rest"), "part", "rest")
    ranges = ranges.select("source", "part", (F.col("rest") - F.col("before")).alias("rest"))
    inside = (
        rows.withColumn("part", part).alias("p")
        .join(ranges.alias("t"), same & (F.col("p.part") == F.col("t.part")))
        .groupBy("p.source", "key").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    )
    cuts = crossing(inside, "key", "rest").select("source", F.col("key").alias("cut"), "words", (F.col("rest") - F.col("before")).alias("part_words"))
    plan = targets.alias("t").join(cuts.alias("p"), same, "left").select("t.*", "cut", "words", "part_words")
    # Each source's plan goes to several tasks, and its documents are dealt over them.
    plan = plan.select("*", F.explode(F.sequence(F.lit(0), F.lit(_DEALS - 1))).alias("deal"))

    more = F.when(F.col("key") < F.col("cut"), F.col("size")).when(
        F.col("key") == F.col("cut"), F.floor(F.col("part_words") * F.col("size") / F.col("words"))
    ).otherwise(0)
    taken = (F.col("size") * F.col("epochs") + more).cast("long")
    own = F.col(given[source_col]).eqNullSafe(F.col("source")) & (F.pmod("key", F.lit(_DEALS)) == F.col("deal"))
    return keyed.join(plan, own).withColumn("taken", taken).select(
        *[F.col(given[name]).alias(name) for name in docs.columns if name not in new], *new
    )


def mix_documents(spark, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the ``documents`` table takes."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
