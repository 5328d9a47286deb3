"""Frequent itemsets, containment support and association rules over baskets.

A basket table has one row per basket and an ``items`` column holding its
distinct items sorted by code point.  Support is always a number of baskets.

* Frequent itemsets grow by one item at a time.  Each set keeps, for the baskets
  holding it, only the more frequent items they hold besides, and equal rests are
  merged.  So common items have short rests, and no task needs all baskets of an
  item or a structure as deep as a basket is long.
* Rules use every non-empty proper subset of each frequent set as an
  antecedent (multi-item consequents included), found by enumerating subset
  bit masks of the sorted set, one row each, and equi-joining on the sorted
  child array.
  No pairwise comparison of itemsets is made.
* Suggestions look for a basket's antecedents by growing them item by item too, and
  join only as many rules of each as the basket can need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateful.operators.dense_ids import number_rows
from plateful.runtime import checkpoint_dir

# Subsets are enumerated by bit masks, in runs of so many bits.
_RUN_BITS = 12
# Holders of an item go to one task unless they are more than one in so many occurrences.
_HOT_SHARE = 512
# An antecedent's rules are joined to baskets in runs of so many, by parts of so many baskets that hold it.
_RULE_RUN = 16
_HOLDERS = 10_000


def item_counts(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Basket count of every item: ``item``, ``n_baskets``."""
    return (
        baskets.select(F.explode(F.array_distinct(items_col)).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )


def auto_min_count(baskets: DataFrame, items_col: str = "items") -> int | None:
    """The rarest item's basket count, raised to 2 if it is 1 (None without items)."""
    row = item_counts(baskets, items_col).agg(F.min("n_baskets").alias("m")).first()
    if row is None or row["m"] is None:
        return None
    return max(int(row["m"]), 2)


def frequent_itemsets(
    baskets: DataFrame, min_count: int | None = None, items_col: str = "items", num_partitions: int | None = None
) -> DataFrame:
    """Every non-empty itemset held by at least ``min_count`` baskets.

    Columns: ``items`` (sorted ascending), ``size``, ``n_baskets``.  With no
    ``min_count`` the automatic threshold applies.  Baskets must hold distinct
    items; empty baskets are ignored.  The result is persisted, so a job that
    reads it several times mines once.
    """
    checkpoint_dir(baskets.sparkSession)
    unique = F.size(F.array_distinct("items")) == F.size("items")
    data = baskets.select(F.col(items_col).alias("items")).where(
        F.when(unique, F.size("items") > 0).when(~unique, F.raise_error(F.lit("Items in a basket must be unique")).cast("boolean"))
    )
    if num_partitions:
        data = data.repartition(num_partitions)
    contents = data.groupBy("items").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = contents.select(F.explode("items").alias("item"), "n").where("item IS NOT NULL").groupBy("item").agg(F.sum("n").alias("n_baskets"))
    if min_count is None:
        min_count = max(counts.agg(F.min("n_baskets")).first()[0] or 0, 2)
    enough = F.col("n_baskets") >= max(int(min_count), 1)

    # Items are numbered from the rarest to the most common.
    places = number_rows(counts.where(enough), [F.col("n_baskets").asc(), F.col("item").asc()], "place")
    held = (
        contents.withColumn("basket", F.monotonically_increasing_id()).select("basket", "n", F.explode("items").alias("item"))
        .join(places.select("item", "place"), "item")
        .groupBy("basket", "n").agg(F.sort_array(F.collect_list("place")).alias("rest"))
    )
    rests = _extended(held.withColumn("set", F.array().cast("array<int>")))
    found = []
    while not rests.isEmpty():
        larger = rests.select("set", F.explode("rest").alias("place"), "n").groupBy("set", "place").agg(F.sum("n").alias("n_baskets"))
        larger = larger.where(enough).checkpoint()
        found.append(larger.select(F.concat("set", F.array("place")).alias("set"), "n_baskets"))
        kept = larger.groupBy("set").agg(F.collect_list("place").alias("kept"))
        rests = _extended(rests.join(kept, "set").select("set", F.array_intersect("rest", "kept").alias("rest"), "n"))

    itemsets = places.select(F.array("item").alias("items"), "n_baskets")
    if found:
        sets = reduce(DataFrame.union, found)
        named = sets.select("set", "n_baskets", F.explode("set").alias("place")).join(places.select("item", "place"), "place")
        itemsets = itemsets.union(
            named.groupBy("set", "n_baskets").agg(F.array_sort(F.collect_list("item")).alias("items")).select("items", "n_baskets")
        )
    return itemsets.select("items", F.size("items").alias("size"), "n_baskets").persist()


def _extended(rests: DataFrame) -> DataFrame:
    """Each ``set`` with each item of its ``rest`` added, and what follows that item as the new rest."""
    longer = rests.select("set", "rest", "n", F.posexplode("rest").alias("at", "place")).where(F.col("at") < F.size("rest") - 1)
    return longer.select(
        F.concat("set", F.array("place")).alias("set"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n"
    ).groupBy("set", "rest").agg(F.sum("n").alias("n")).checkpoint()


def subset_pairs(itemsets: DataFrame) -> DataFrame:
    """Each itemset of two or more items with every non-empty proper subset.

    Input: ``items`` (sorted) and ``n_baskets`` for a downward-closed family
    of itemsets (every subset of a member is a member), such as the frequent
    itemsets.  Output: ``parent``, ``child``, ``parent_count``,
    ``child_count``; a set of k items gives 2^k - 2 rows.
    """
    multi = itemsets.where(F.size("items") >= 2).select("items", "n_baskets", F.size("items").alias("k"))
    # Mask m (1 .. 2^k - 2) selects the items whose bit is set.  High and low bits
    # are exploded apart, so no row ever holds an array of all masks.
    runs = multi.select("*", F.expr(f"explode(sequence(0L, shiftleft(1L, greatest(k - {_RUN_BITS}, 0)) - 1L)) AS high"))
    masks = runs.select("*", F.expr(f"explode(sequence(0L, shiftleft(1L, least(k, {_RUN_BITS})) - 1L)) AS low")).select(
        "items", "n_baskets", "k", F.expr(f"shiftleft(high, {_RUN_BITS}) | low AS mask")
    )
    pairs = masks.where("mask > 0 AND mask < shiftleft(1L, k) - 1L").select(
        F.col("items").alias("parent"),
        F.col("n_baskets").alias("parent_count"),
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1L) = 1L) AS child"),
    )
    counts = itemsets.select(F.col("items").alias("child"), F.col("n_baskets").alias("child_count"))
    return pairs.join(counts, "child").select("parent", "child", "parent_count", "child_count")


def association_rules(itemsets: DataFrame) -> DataFrame:
    """All-splits rules A -> P - A with confidence in percent, no cut-off.

    Columns: ``antecedent``, ``consequent`` (both sorted), ``support_all``,
    ``support_antecedent``, ``confidence`` = 100 * support_all / support_antecedent.
    """
    pairs = subset_pairs(itemsets)
    return pairs.select(
        F.col("child").alias("antecedent"),
        F.array_except("parent", "child").alias("consequent"),
        F.col("parent_count").alias("support_all"),
        F.col("child_count").alias("support_antecedent"),
        (F.lit(100.0) * F.col("parent_count") / F.col("child_count")).alias("confidence"),
    )


def rule_lift(rules: DataFrame, itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Adds ``support_consequent``, ``lift`` and ``leverage`` to association rules.

    A consequent is a subset of a frequent itemset, so it is frequent itself
    and its count is one equi-join away on the sorted items.  With n baskets,
    lift = n * support_all / (support_antecedent * support_consequent): above
    1 the two sides are liked together more often than independence predicts.
    Leverage is the difference of the joint share and the product of shares.
    """
    counts = itemsets.select(F.col("items").alias("consequent"), F.col("n_baskets").alias("support_consequent"))
    n = F.lit(float(n_baskets))
    joined = rules.join(counts, "consequent")
    return joined.select(
        *rules.columns,
        "support_consequent",
        (n * F.col("support_all") / (F.col("support_antecedent") * F.col("support_consequent"))).alias("lift"),
        (F.col("support_all") / n - (F.col("support_antecedent") / n) * (F.col("support_consequent") / n)).alias("leverage"),
    )


def rules_from_item(itemsets: DataFrame, item: str) -> DataFrame:
    """Rules whose antecedent is exactly ``[item]``, straight from the frequent
    sets that contain it (no subset enumeration needed)."""
    single = itemsets.where((F.size("items") == 1) & (F.col("items")[0] == item)).select("n_baskets").first()
    containing = itemsets.where((F.size("items") >= 2) & F.array_contains("items", item))
    if single is None:
        containing = containing.where(F.lit(False))
    support = int(single["n_baskets"]) if single is not None else 1
    return containing.select(
        F.array(F.lit(item)).alias("antecedent"),
        F.array_remove("items", item).alias("consequent"),
        F.col("n_baskets").alias("support_all"),
        F.lit(support).cast("long").alias("support_antecedent"),
        (F.lit(100.0) * F.col("n_baskets") / F.lit(support)).alias("confidence"),
    )


def containment_pairs(sets: DataFrame, holders: DataFrame) -> DataFrame:
    """Each set with each holder that has all of its items.

    ``sets`` has ``items``, ``holders`` has ``held``, both arrays of distinct items; other
    columns are kept.  A set is compared only with holders of its rarest item.  Holders of
    a frequent item are dealt over many tasks, and the sets with it go to each of them.
    """
    counts = item_counts(holders, "held").persist()
    total = counts.agg(F.sum("n_baskets")).first()[0] or 0
    # Fewer than _HOT_SHARE items can have more than this share of all occurrences.
    hot = {r["item"]: -(-r["n_baskets"] * _HOT_SHARE // total) for r in counts.where(F.col("n_baskets") * _HOT_SHARE > total).collect()}
    known = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair]) if hot else None

    def parts(item: str) -> Column:
        return F.coalesce(F.try_element_at(known, F.col(item)), F.lit(1)) if hot else F.lit(1)

    rarest = (
        sets.select("items", F.explode("items").alias("item")).distinct().join(counts, "item")
        .groupBy("items").agg(F.min(F.struct("n_baskets", "item")).alias("rarest"))
        .select("items", F.col("rarest.item").alias("_pivot"))
    )
    placed = sets.join(rarest, "items").select("*", F.explode(F.sequence(F.lit(0), parts("_pivot") - 1)).alias("_part"))
    dealt = holders.select("*", F.explode("held").alias("_pivot")).select("*", F.pmod(F.hash("held"), parts("_pivot")).alias("_part"))
    return (
        placed.join(dealt, ["_pivot", "_part"]).where(F.size(F.array_except("items", "held")) == 0).drop("_pivot", "_part")
    )


def containment_support(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """For each distinct basket content of two or more items: ``n_equal``
    baskets hold exactly it, ``n_containing`` hold all of its items.

    Contents are weighted by their multiplicity instead of being repeated.
    """
    contents = baskets.groupBy(F.col(items_col).alias("items")).agg(F.count(F.lit(1)).alias("n_equal"))
    holders = contents.select(F.col("items").alias("held"), F.col("n_equal").alias("n_held"))
    pairs = containment_pairs(contents.where(F.size("items") >= 2), holders)
    return pairs.groupBy("items", "n_equal").agg(F.sum("n_held").alias("n_containing"))


def single_item_rules(itemsets: DataFrame) -> DataFrame:
    """Rules that suggest one item: ``antecedent``, ``item``, ``support_all``, ``support_antecedent`` and
    ``confidence`` in percent.

    Of an antecedent's rules with an item among their consequents, the one with nothing
    else there has the greatest support and confidence, so these stand for all of them.
    """
    suggested = itemsets.where(F.size("items") >= 2).select("items", "n_baskets", F.explode("items").alias("item"))
    counts = itemsets.select(F.col("items").alias("antecedent"), F.col("n_baskets").alias("support_antecedent"))
    return suggested.withColumn("antecedent", F.array_remove("items", F.col("item"))).join(counts, "antecedent").select(
        "antecedent", "item", F.col("n_baskets").alias("support_all"), "support_antecedent",
        (F.lit(100.0) * F.col("n_baskets") / F.col("support_antecedent")).alias("confidence"),
    )


def held_sets(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    """Each basket with each of the sets whose items it all holds.

    ``baskets`` has ``basket``, a key, and ``held``; ``sets`` has ``items`` and ``n_baskets``, and with a set
    all its subsets.  Returns ``basket``, ``n_held``, ``path`` and the other columns of ``sets``; a path
    stands for the set's items, as numbers from the rarest to the most common.

    A basket's sets grow by one item at a time, and only by items that follow in some larger set.
    """
    order = [F.col("n_baskets").asc(), F.col("item").asc()]
    places = number_rows(sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "n_baskets"), order, "place")
    places = places.select("item", "place").persist()
    others = [c for c in sets.columns if c != "items"]
    paths = (
        sets.select("*", F.explode("items").alias("item")).join(places, "item")
        .groupBy("items", *others).agg(F.sort_array(F.collect_list("place")).alias("path")).drop("items").persist()
    )
    following = (
        paths.where(F.size("path") > 1).select(F.expr("slice(path, 1, size(path) - 1)").alias("path"), F.element_at("path", -1).alias("place"))
        .groupBy("path").agg(F.collect_list("place").alias("following"))
    )
    paths = paths.join(following, "path", "left").persist()
    rests = (
        baskets.select("basket", F.size("held").alias("n_held"), F.explode("held").alias("item")).join(places, "item")
        .groupBy("basket", "n_held").agg(F.sort_array(F.collect_list("place")).alias("rest"))
        .withColumn("path", F.array().cast("array<int>"))
    )
    found = []
    for size in range(1, (paths.agg(F.max(F.size("path"))).first()[0] or 1) + 1):
        longer = rests.select("basket", "n_held", "path", "rest", F.posexplode("rest").alias("at", "place")).select(
            "basket", "n_held", F.concat("path", F.array("place")).alias("path"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
        )
        level = longer.join(paths.where(F.size("path") == size), "path").checkpoint()
        found.append(level.select("basket", "n_held", "path", *others))
        rests = level.select("basket", "n_held", "path", F.array_intersect("rest", "following").alias("rest")).where(F.size("rest") > 0)
    return reduce(DataFrame.union, found)


def suggest_items(baskets: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """The k items that rules suggest most strongly to each distinct basket content and that it lacks.

    ``baskets`` has ``items``; ``rules`` comes from ``single_item_rules``.  Returns ``items``,
    ``rank`` from 1, ``item``, ``confidence`` and ``support``.  Suggestions are ordered by
    confidence, then support, then item.

    A basket of n items holds at most n - a of the items that an antecedent of a items suggests.
    So its k suggestions are among the k + n - a strongest rules of each antecedent, and no others are joined.
    """
    contents = baskets.select(F.col("items").alias("held")).distinct().withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    antecedents = rules.groupBy(F.col("antecedent").alias("items")).agg(
        F.max("support_antecedent").alias("n_baskets"), F.count(F.lit(1)).alias("n_rules")
    ).withColumn("rule_set", F.monotonically_increasing_id()).checkpoint()
    strongest = Window.partitionBy("rule_set").orderBy(F.col("support_all").desc(), F.col("item").asc())
    # Rules of an antecedent are joined by runs, and apart for parts of the baskets if many hold it.
    ranked = rules.join(antecedents.withColumnRenamed("items", "antecedent"), "antecedent").select(
        "rule_set", "n_baskets", "item", F.struct("confidence", "support_all").alias("rule"),
        F.floor((F.row_number().over(strongest) - 1) / _RULE_RUN).alias("run"),
    ).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), _parts() - 1)))
    needed = F.least(F.col("n_rules"), k + F.col("n_held") - F.size("path"))
    applying = held_sets(contents, antecedents).select(
        "basket", "rule_set", F.pmod("basket", _parts()).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((needed - 1) / _RULE_RUN))).alias("run"),
    )
    # A small row here meets a whole run of rules, so the tasks stay as many as set, however small their input.
    keys = ["rule_set", "part", "run"]
    applying = applying.repartition(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    best = applying.join(ranked, keys).groupBy("basket", "item").agg(F.max("rule").alias("best"))
    lacking = best.join(contents.select("basket", F.explode("held").alias("item")), ["basket", "item"], "left_anti")
    order = Window.partitionBy("basket").orderBy(F.col("best.confidence").desc(), F.col("best.support_all").desc(), F.col("item").asc())
    top = lacking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(contents, "basket").select(
        F.col("held").alias("items"), "rank", "item", "best.confidence", F.col("best.support_all").alias("support")
    )


def _parts() -> Column:
    return F.floor(F.col("n_baskets") / _HOLDERS) + 1
