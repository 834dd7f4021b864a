"""Products that are bought together.

A basket is the set of names in one record. Large baskets are cut into blocks, and every two
blocks of a basket are one piece of work. The pieces are dealt over all tasks before their pairs
are formed, so neither a basket of thousands of names nor a product in every other basket
fills a task: pairs are counted partially before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketscore.functions.json import parse_items as items_of
from basketscore.operators.transactions import parse_transactions

#: Names in a block of a basket; two blocks give 10,000 pairs at most.
BLOCK = 100

#: Characters of a name that are shuffled as they are.
SHORT = 64


def _key(name: Column) -> Column:
    """The name, or for a long one its beginning and digest, which no short name can equal."""
    return F.when(F.length(name) <= SHORT, name).otherwise(F.concat(F.substring(name, 1, SHORT), F.sha2(name.cast("binary"), 256)))


def basket_blocks(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every two blocks of names of every basket: ``first``, ``left`` and ``right``.

    Names are distinct and in code point order. ``right`` is NULL where ``left`` is paired with itself;
    each name is in exactly one such row, and ``first`` marks one of them per basket.
    """
    parsed = parse_transactions(records).select("partition", "offset", items_of(F.col("product")).alias("items"))
    names = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda item: item["name"]), lambda name: name.isNotNull())))
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(block))

    def part(start: Column) -> Column:
        return F.slice("names", start + 1, F.lit(block))

    def piece(start: Column, other: Column) -> Column:
        right = F.when(other > start, part(other))
        return F.struct((other == 0).alias("first"), part(start).alias("left"), right.alias("right"))

    pieces = F.flatten(F.transform(starts, lambda a: F.transform(F.filter(starts, lambda b: b >= a), lambda b: piece(a, b))))
    baskets = parsed.select("partition", "offset", names.alias("names")).withColumn("size", F.size("names"))
    # An empty basket gives no pieces; a filter here would repeat the parse below it.
    found = baskets.select("partition", "offset", F.posexplode_outer(F.when(F.col("size") > 0, pieces)).alias("piece", "p"))
    # With a number given, adaptive execution doesn't join small partitions: they grow when pairs are formed.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = found.where(F.col("piece").isNotNull()).repartition(tasks, "partition", "offset", "piece")
    return dealt.select("p.first", "p.left", "p.right")


def bought_together(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share a basket, and how much more often than by chance.

    Columns: ``name_a`` and ``name_b`` (in code point order), ``baskets`` with both, ``confidence_ab`` (their share of
    the baskets with ``name_a``), ``confidence_ba``, and ``lift`` (1 if the two are independent). Every record whose
    items have a name is a basket, re-sent ones included. Names are compared as exact text.
    """
    blocks = basket_blocks(records, block)
    # The NULL name counts the baskets. Both branches read the same shuffle.
    own = F.when(F.col("right").isNull(), F.when(F.col("first"), F.array_append("left", F.lit(None))).otherwise(F.col("left")))
    products = blocks.select(F.explode(own).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    everything = products.where(F.col("name").isNull()).select("n").scalar()
    products = products.where(F.col("name").isNotNull()).select(_key(F.col("name")).alias("key"), "name", "n")

    keyed = blocks.select(F.transform("left", _key).alias("left"), F.transform("right", _key).alias("right"))
    lefts = keyed.select(F.posexplode("left").alias("at", "a"), "left", "right")
    partners = F.coalesce("right", F.slice("left", F.col("at") + 2, F.lit(block)))
    pairs = lefts.select("a", F.explode(partners).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))

    a, b = (products.select(F.col("key").alias(k), F.col("name").alias(f"name_{k}"), F.col("n").alias(f"n_{k}")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").select(
        "name_a",
        "name_b",
        "baskets",
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("baskets") * everything.cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )
