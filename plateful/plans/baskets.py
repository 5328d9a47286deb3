"""Basket jobs: liked-restaurant baskets, shard scans, itemsets and rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.functions.baskets import format_basket_line, item_set, parse_basket_line
from plateful.functions.reviews import parse_rating
from plateful.functions.text import normalize_name
from plateful.operators import itemsets as I
from plateful.operators.dense_ids import number_rows
from plateful.operators.scope import DEFAULT_CATEGORY, DEFAULT_CITY, scope_businesses, votes_complete
from plateful.plans.reviews import CURRENT_REVIEWS_SQL, SCOPED_BUSINESSES_SQL, current
from plateful.runtime import scratch_path
from plateful.sources import tables
from plateful.sources.basket_text import line_baskets, parse_lines, read_basket_files, write_basket_lines

# ---------------------------------------------------------------------------
# Reference statements.

PARSED_LINES_SQL = """
SELECT shard, line_no,
  list_filter(list_transform(string_split(translate(line, '"[]', ''), ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS items
FROM basket_lines
"""

LINE_BASKETS_SQL = f"""
SELECT row_number() OVER () AS basket, list_sort(list_distinct(items)) AS items
FROM ({PARSED_LINES_SQL}) WHERE len(items) > 0
"""

LIKED_BASKETS_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT item)) AS items, CAST(count(DISTINCT item) AS INTEGER) AS n_items
FROM (
  SELECT r.user_id, regexp_replace(b.name, '[^a-zA-Z0-9]', '', 'g') AS item
  FROM ({CURRENT_REVIEWS_SQL}) r JOIN ({SCOPED_BUSINESSES_SQL}) b ON r.business_id = b.business_id
  WHERE r.useful IS NOT NULL AND r.funny IS NOT NULL AND r.cool IS NOT NULL
    AND try_cast(trim(r.stars, ' ') AS DOUBLE) IN (3, 4, 5) AND r.user_id IS NOT NULL)
WHERE item <> ''
GROUP BY user_id
"""


def _frequent_sql(baskets_sql: str, min_count_sql: str) -> str:
    """Level-wise frequent itemsets of a basket relation (basket, items)."""
    return f"""
WITH RECURSIVE b AS ({baskets_sql}),
e AS (SELECT basket, unnest(items) AS item FROM b),
mc AS (SELECT ({min_count_sql}) AS m),
f(items, n) AS (
  SELECT [item], count(*) FROM e GROUP BY item HAVING count(*) >= (SELECT m FROM mc)
  UNION ALL
  SELECT list_append(f.items, e.item), count(*)
  FROM f JOIN b ON list_has_all(b.items, f.items) JOIN e ON e.basket = b.basket AND e.item > f.items[-1]
  GROUP BY f.items, e.item HAVING count(*) >= (SELECT m FROM mc))
"""


def _auto_min_sql(baskets_alias: str = "e") -> str:
    return f"SELECT greatest(min(c), 2) FROM (SELECT count(*) AS c FROM {baskets_alias} GROUP BY item)"


_RULES_OF_SETS_SQL = """
SELECT c.items AS antecedent, list_filter(p.items, lambda x: NOT list_contains(c.items, x)) AS consequent,
       p.n AS support_all, c.n AS support_antecedent, 100.0 * p.n / c.n AS confidence
FROM f p JOIN f c ON len(c.items) < len(p.items) AND list_has_all(p.items, c.items)
WHERE len(p.items) >= 2
"""


def _rules_sql(frequent_sql: str) -> str:
    return frequent_sql + _RULES_OF_SETS_SQL


LIKED_BASKET_RELATION_SQL = f"SELECT row_number() OVER () AS basket, items FROM ({LIKED_BASKETS_SQL})"


# ---------------------------------------------------------------------------
# Baskets.


def shard_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket (distinct sorted items) per non-empty line of every shard."""
    return line_baskets(tables.basket_lines(spark, data_dir))


def liked_basket_table(
    reviews: DataFrame, businesses: DataFrame, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY,
    liked: tuple[float, ...] = (3.0, 4.0, 5.0), distinct: bool = True,
) -> DataFrame:
    """One basket per user of the distinct cleaned names of scoped businesses
    the user rated with a liked rating (current reviews with complete votes).

    ``reviews`` must already hold one current row per review.  With
    ``distinct=False`` a basket keeps one entry per liked review, repeats
    included, in no set order.
    """
    scoped = scope_businesses(businesses, category, city).select(
        "business_id", normalize_name("name").alias("item")
    )
    liked_rows = (
        votes_complete(reviews)
        .where(parse_rating("stars").isin(*liked) & F.col("user_id").isNotNull())
        .select("user_id", "business_id")
        .join(scoped, "business_id")
        .where(F.col("item") != "")
    )
    collected = F.array_sort(F.collect_set("item")) if distinct else F.collect_list("item")
    baskets = liked_rows.groupBy("user_id").agg(collected.alias("items"))
    return baskets.select("user_id", "items", F.size("items").alias("n_items"))


def liked_baskets(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """One basket per user of the scoped restaurants they rated 3, 4 or 5."""
    cur = current(spark, data_dir, ["user_id", "business_id", "stars", "useful", "funny", "cool"])
    return liked_basket_table(cur, tables.businesses(spark, data_dir), category, city)


def export_liked_baskets(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Writes users' liked baskets as shard lines to a new folder and returns
    the baskets.  Refuses to write when the folder exists; without ``path`` the
    folder is a new one under the checkpoint folder."""
    baskets = liked_baskets(spark, data_dir).persist()
    write_basket_lines(baskets, path or scratch_path(spark, "liked-baskets"))
    return baskets


# ---------------------------------------------------------------------------
# Shard jobs.

BASKET_SHARD_SCAN_SQL = f"""
SELECT shard, line_no, items, list_sort(list_distinct(items)) AS distinct_items FROM ({PARSED_LINES_SQL})
"""


def basket_shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every shard as its written items and their distinct set."""
    return parse_lines(tables.basket_lines(spark, data_dir)).select("shard", "line_no", "items", "distinct_items")


def scan_shard_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like basket_shard_scan, but straight from shard text files."""
    return parse_lines(read_basket_files(spark, paths)).select("shard", "line_no", "items", "distinct_items")


ITEM_FREQUENCY_SQL = f"""
SELECT item, count(DISTINCT (shard, line_no)) AS n_baskets, count(*) AS n_occurrences
FROM (SELECT shard, line_no, unnest(items) AS item FROM ({PARSED_LINES_SQL}))
GROUP BY item
"""


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: baskets holding it and times written, over all shard lines.

    Repeats are counted inside each line before the shuffle, so the only
    shuffle is one partial-aggregated group-by on the item.
    """
    items = tables.basket_lines(spark, data_dir).select(parse_basket_line("line").alias("items"))
    per_line = items.select(
        F.explode(
            F.transform(
                F.array_distinct("items"),
                lambda it: F.struct(
                    it.alias("item"), F.size(F.filter("items", lambda x: x == it)).alias("n")
                ),
            )
        ).alias("c")
    )
    return per_line.groupBy(F.col("c.item").alias("item")).agg(
        F.count(F.lit(1)).alias("n_baskets"), F.sum("c.n").cast("long").alias("n_occurrences")
    )


AUTO_MIN_SUPPORT_SQL = f"""
WITH b AS ({LINE_BASKETS_SQL}), e AS (SELECT basket, unnest(items) AS item FROM b),
c AS (SELECT item, count(*) AS n FROM e GROUP BY item)
SELECT (SELECT count(*) FROM b) AS n_baskets, (SELECT count(*) FROM c) AS n_items,
       (SELECT min(n) FROM c) AS rarest_count,
       (SELECT CASE WHEN min(n) = 1 THEN 2 ELSE min(n) END FROM c) AS min_count
"""


def auto_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """The automatic support threshold with the figures it comes from."""
    baskets = shard_baskets(spark, data_dir)
    counts = I.item_counts(baskets)
    n_baskets = baskets.agg(F.count(F.lit(1)).alias("n_baskets"))
    summary = counts.agg(F.count(F.lit(1)).alias("n_items"), F.min("n_baskets").alias("rarest_count"))
    both = n_baskets.unionByName(summary, allowMissingColumns=True).agg(
        F.max("n_baskets").alias("n_baskets"), F.max("n_items").alias("n_items"), F.max("rarest_count").alias("rarest_count")
    )
    return both.select(
        F.coalesce("n_baskets", F.lit(0)).cast("long").alias("n_baskets"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.col("rarest_count").cast("long").alias("rarest_count"),
        F.when(F.col("rarest_count") == 1, F.lit(2)).otherwise(F.col("rarest_count")).cast("long").alias("min_count"),
    )


FREQUENT_ITEMSETS_SQL = _frequent_sql(LINE_BASKETS_SQL, _auto_min_sql()) + """
SELECT items, CAST(len(items) AS INTEGER) AS size, n AS n_baskets FROM f
"""


def frequent_itemsets(spark: SparkSession, data_dir: str, min_count: int | None = None) -> DataFrame:
    """Every itemset held by at least min_count shard baskets (default: automatic)."""
    return I.frequent_itemsets(shard_baskets(spark, data_dir), min_count)


ITEMSET_SUPPORT_SQL = f"""
WITH b AS ({LINE_BASKETS_SQL}),
d AS (SELECT items, count(*) AS n_equal FROM b WHERE len(items) >= 2 GROUP BY items)
SELECT d.items, d.n_equal, (SELECT count(*) FROM b WHERE list_has_all(b.items, d.items)) AS n_containing FROM d
"""


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct multi-item basket: baskets equal to it and containing it."""
    return I.containment_support(shard_baskets(spark, data_dir))


ITEMSET_SUBSET_PAIRS_SQL = _frequent_sql(LINE_BASKETS_SQL, "2") + """
SELECT p.items AS parent, c.items AS child, p.n AS parent_count, c.n AS child_count
FROM f p JOIN f c ON len(c.items) < len(p.items) AND list_has_all(p.items, c.items)
WHERE len(p.items) >= 2
"""


def itemset_subset_pairs(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Each frequent set of two or more items with each non-empty proper subset."""
    return I.subset_pairs(I.frequent_itemsets(shard_baskets(spark, data_dir), min_count))


BASKET_SIZE_PROFILE_SQL = f"""
SELECT CAST(len(list_distinct(items)) AS INTEGER) AS size, count(*) AS n_lines,
       count(*) FILTER (WHERE len(items) > len(list_distinct(items))) AS n_with_repeats
FROM ({PARSED_LINES_SQL}) GROUP BY 1
"""


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of distinct basket sizes over all shard lines."""
    items = tables.basket_lines(spark, data_dir).select(parse_basket_line("line").alias("items"))
    return (
        items.select(
            F.size(F.array_distinct("items")).alias("size"),
            (F.size("items") > F.size(F.array_distinct("items"))).alias("repeats"),
        )
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("repeats").alias("n_with_repeats"))
    )


SHARD_BASKET_RULES_SQL = _rules_sql(_frequent_sql(LINE_BASKETS_SQL, _auto_min_sql()))


def shard_basket_rules(spark: SparkSession, data_dir: str, min_count: int | None = None) -> DataFrame:
    """Association rules mined from all shard lines together."""
    return I.association_rules(I.frequent_itemsets(shard_baskets(spark, data_dir), min_count))


def shard_file_rules(spark: SparkSession, paths: str | list[str], min_count: int | None = None) -> DataFrame:
    """Like shard_basket_rules, but straight from shard text files."""
    return I.association_rules(I.frequent_itemsets(line_baskets(read_basket_files(spark, paths)), min_count))


def rule_backtest(lines: DataFrame, every: int = 5, k: int = 10, min_count: int | None = None) -> DataFrame:
    """How often rules of most basket files find an item withheld from a basket of the others.

    ``lines`` has ``shard`` and ``line``.  Every fifth shard by name is for testing; rules come
    from the others.  Each item of a test basket is withheld once.  Per number of items left:
    the cases, those with any suggestion, those whose k suggestions hold the item, and those
    where the k most popular other items hold it.
    """
    shards = number_rows(lines.select("shard").distinct(), [F.col("shard").asc()], "place")
    lines = lines.join(shards, "shard")
    train = line_baskets(lines.where(F.col("place") % every != 0)).persist()
    rules = I.single_item_rules(I.frequent_itemsets(train, min_count)).persist()
    popular = train.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    popular = number_rows(popular, [F.col("n").desc(), F.col("item").asc()], "place", id_type="long").select("item", "place")

    # Equal baskets are tried once and counted as often as they occur.
    tests = line_baskets(lines.where(F.col("place") % every == 0)).where(F.size("items") >= 2).groupBy("items").agg(F.count("*").alias("n"))
    cases = tests.select("items", "n", F.explode("items").alias("item")).join(popular, "item", "left")
    # Items of the basket that are more popular than the withheld one aren't in the list, so it moves up.
    above = F.row_number().over(Window.partitionBy("items").orderBy(F.col("place").asc_nulls_last())) - 1
    cases = cases.select(
        F.array_remove("items", F.col("item")).alias("items"), "n", F.col("item").alias("withheld"),
        F.coalesce(F.col("place") - above <= k, F.lit(False)).alias("popular_hit"),
    ).persist()
    lists = I.suggest_items(cases, rules, k).groupBy("items").agg(F.collect_list("item").alias("suggested"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return cases.join(lists, "items", "left").groupBy(F.size("items").alias("n_given")).agg(
        F.sum("n").alias("n_cases"), total(F.col("suggested").isNotNull()).alias("n_covered"),
        total(F.array_contains("suggested", F.col("withheld"))).alias("n_hits"), total(F.col("popular_hit")).alias("n_popular_hits"),
    )


def shard_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests the rules of most basket files on the baskets of the rest."""
    return rule_backtest(tables.basket_lines(spark, data_dir))


def shard_file_backtest(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like shard_rule_backtest, but straight from shard text files."""
    return rule_backtest(read_basket_files(spark, paths))


RULES_FOR_ITEM_SQL = _frequent_sql(LINE_BASKETS_SQL, "2") + """
, top AS (SELECT items[1] AS item FROM f WHERE len(items) = 1 ORDER BY n DESC, items[1] LIMIT 1),
r AS (
  SELECT c.items AS antecedent, list_filter(p.items, lambda x: NOT list_contains(c.items, x)) AS consequent,
         p.n AS support_all, c.n AS support_antecedent, 100.0 * p.n / c.n AS confidence
  FROM f p JOIN f c ON len(c.items) = 1 AND len(p.items) >= 2 AND list_has_all(p.items, c.items)
  WHERE c.items[1] = (SELECT item FROM top))
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, support_all DESC, consequent) AS INTEGER) AS rank, *
FROM r ORDER BY confidence DESC, support_all DESC, consequent LIMIT 10
"""


def rules_for_item(
    spark: SparkSession, data_dir: str, item: str | None = None, k: int = 10, min_count: int = 2
) -> DataFrame:
    """People who liked ``item`` also liked: its strongest single-antecedent rules.

    The default item is the one held by the most baskets (ties: smallest).
    """
    sets = I.frequent_itemsets(shard_baskets(spark, data_dir), min_count)
    if item is None:
        top = (
            sets.where(F.col("size") == 1)
            .orderBy(F.col("n_baskets").desc(), F.col("items")[0].asc())
            .select(F.col("items")[0].alias("item"))
            .first()
        )
        item = top["item"] if top is not None else ""
    rules = I.rules_from_item(sets, item)
    order = [F.col("confidence").desc(), F.col("support_all").desc(), F.col("consequent").asc()]
    top_k = rules.orderBy(*order).limit(k)
    return top_k.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *rules.columns)


# ---------------------------------------------------------------------------
# Liked-basket jobs.


def basket_rules(
    spark: SparkSession, data_dir: str, min_count: int | None = None,
    category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY,
) -> DataFrame:
    """Association rules mined from users' liked-restaurant baskets."""
    baskets = liked_baskets(spark, data_dir, category, city).select("items")
    return I.association_rules(I.frequent_itemsets(baskets, min_count))


BASKET_RULES_SQL = _rules_sql(_frequent_sql(LIKED_BASKET_RELATION_SQL, _auto_min_sql()))

BASKET_RULE_LIFT_SQL = (
    _frequent_sql(LIKED_BASKET_RELATION_SQL, _auto_min_sql())
    + """,
r AS (
  SELECT c.items AS antecedent, list_filter(p.items, lambda x: NOT list_contains(c.items, x)) AS consequent,
         p.n AS support_all, c.n AS support_antecedent, 100.0 * p.n / c.n AS confidence
  FROM f p JOIN f c ON len(c.items) < len(p.items) AND list_has_all(p.items, c.items)
  WHERE len(p.items) >= 2),
nb AS (SELECT count(*) AS n FROM b WHERE len(items) > 0)
SELECT r.*, k.n AS support_consequent,
       1.0 * (SELECT n FROM nb) * r.support_all / (r.support_antecedent * k.n) AS lift,
       1.0 * r.support_all / (SELECT n FROM nb)
         - (1.0 * r.support_antecedent / (SELECT n FROM nb)) * (1.0 * k.n / (SELECT n FROM nb)) AS leverage
FROM r JOIN f k ON k.items = r.consequent
"""
)


def basket_rule_lift(
    spark: SparkSession, data_dir: str, min_count: int | None = None,
    category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY,
) -> DataFrame:
    """Liked-restaurant rules with lift and leverage beside confidence, so a
    consequent that almost everyone likes does not look like a strong
    "also liked" pairing."""
    baskets = liked_baskets(spark, data_dir, category, city).select("items").persist()
    itemsets = I.frequent_itemsets(baskets, min_count)
    n_baskets = baskets.where(F.size("items") > 0).count()
    return I.rule_lift(I.association_rules(itemsets), itemsets, n_baskets)


BASKET_RECOMMENDATIONS_SQL = (
    _frequent_sql(LIKED_BASKET_RELATION_SQL, _auto_min_sql())
    + f""",
rules AS ({_RULES_OF_SETS_SQL}),
applying AS (
  SELECT u.user_id, u.items, unnest(r.consequent) AS item, r.confidence, r.support_all
  FROM ({LIKED_BASKETS_SQL}) u JOIN rules r ON list_has_all(u.items, r.antecedent)),
best AS (
  SELECT user_id, item, max({{'confidence': confidence, 'support': support_all}}) AS b
  FROM applying WHERE NOT list_contains(items, item) GROUP BY user_id, item)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY b.confidence DESC, b.support DESC, item) AS INTEGER) AS rank,
       item, b.confidence AS confidence, b.support AS support
FROM best QUALIFY rank <= 10
"""
)


def basket_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10, min_count: int | None = None,
    category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY,
) -> DataFrame:
    """The k restaurants each user hasn't liked yet that the rules of all baskets suggest most strongly."""
    baskets = liked_baskets(spark, data_dir, category, city).select("user_id", "items").persist()
    rules = I.single_item_rules(I.frequent_itemsets(baskets.select("items"), min_count)).persist()
    return baskets.join(I.suggest_items(baskets, rules, k), "items").select("user_id", "rank", "item", "confidence", "support")


BASKET_CSV_EXPORT_SQL = f"""
SELECT user_id, CASE WHEN len(items) >= 2 THEN '"' || array_to_string(items, ', ') || '"'
                     ELSE array_to_string(items, ', ') END AS line
FROM ({LIKED_BASKETS_SQL})
"""


def basket_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Exports liked baskets as shard lines, reads the folder back and checks
    that parsing the lines gives back exactly the baskets.

    Writes to ``path`` (which must not exist), or to a new folder under the
    checkpoint directory.  Returns ``(user_id, line)``.
    """
    baskets = liked_baskets(spark, data_dir).select("user_id", "items").persist()
    target = path or scratch_path(spark, "liked-baskets")
    write_basket_lines(baskets, target)
    back = read_basket_files(spark, target).select(item_set(parse_basket_line("line")).alias("items"))
    expected = baskets.select("items")
    if back.exceptAll(expected).limit(1).count() or expected.exceptAll(back).limit(1).count():
        raise AssertionError(f"baskets read back from {target} differ from those written")
    return baskets.select("user_id", format_basket_line("items").alias("line"))
