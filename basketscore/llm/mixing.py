"""Mixing document sources to target weights.

Documents get a random but repeatable place in their source. Prefix sums of their sizes then
tell which of them fit a source's budget: sums per range of places first, then running sums
inside each range, so no task sees a whole source. A budget above the size of its source is
met by taking the source more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketscore.llm.tables import spare_name, stored, text_or_empty

#: A source is taken at most this many times.
MAX_EPOCHS = 3

#: Ranges of places in a source, as a power of two.
RANGE_BITS = 12

_SEED = 20_11


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cycling_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating, for sources in order."""
    return (rank - 1) % 3 + 1


def budgets(sizes: DataFrame, weight=cycling_weight, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source; adds ``target`` to one row per source.

    ``sizes`` holds ``name``, ``missing`` (the name is null) and ``source_size``. Sources in order
    of their names, null last, share the total size in proportion to ``weight`` of their
    rank. No target exceeds ``max_epochs`` times the source's size; what that leaves over is
    shared by the others in the same way.

    A target is the smaller of its limit and weight times a common level. Capping the
    sources one after the other, those with the lowest limit per weight first, raises the
    level until the next one stays below its limit, so the level is the highest one met.
    """
    limit = F.col("source_size") * max_epochs
    ranked = sizes.withColumn("weight", weight(F.row_number().over(Window.orderBy("missing", "name"))))
    by_limit = Window.orderBy(limit / F.col("weight"), "missing", "name")
    capped = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = ranked.withColumn("level", (total - capped) / others)
    level = F.max("level").over(Window.partitionBy())
    target = F.least(F.col("weight") * level, limit.cast("double"))
    return levels.select("name", "missing", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight=cycling_weight,
    max_epochs: int = MAX_EPOCHS,
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """One row per document with the words that the mix takes from it.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of the source), ``taken`` (words, repeats
    counted) and ``copies``. The words taken from a source add up to its target exactly, so one
    document a source may be taken in part; ``copies`` counts it when half of it or more is
    taken. The order in a source depends only on the ids, and reruns agree.

    A null text has size 0 and a null source is a source of its own. Documents of a source
    without any words are taken once. An empty table gives no rows.
    """
    place = F.xxhash64(F.col(f"`{id_col}`"), F.lit(_SEED))
    rows = stored(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.coalesce(F.col(f"`{source_col}`").cast("string"), F.lit("")).alias("name"),
            F.col(f"`{source_col}`").isNull().alias("missing"),
            word_count(text_or_empty(text_col)).alias("size"),
            place.alias("place"),
            F.shiftrightunsigned(place, 64 - range_bits).alias("range"),
        ),
        "sizes",
    )
    ranges = rows.groupBy("name", "missing", "range").agg(F.sum("size").alias("range_size"))
    targets = budgets(ranges.groupBy("name", "missing").agg(F.sum("range_size").alias("source_size")), weight, max_epochs)
    in_source = Window.partitionBy("name", "missing").orderBy("range")
    starts = ranges.withColumn("start", F.sum("range_size").over(in_source) - F.col("range_size")).drop("range_size")

    in_range = Window.partitionBy("name", "missing", "range").orderBy("place", "id", "size")
    running = F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    before = F.col("start") + running - F.col("size")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.nullif("source_size", F.lit(0)))).otherwise(1)
    placed = rows.join(starts.join(targets, ["name", "missing"]), ["name", "missing", "range"]).withColumn("rounds", rounds)
    left = F.round("target").cast("long") - F.col("rounds") * F.col("source_size") - before
    last = F.greatest(F.lit(0).cast("long"), F.least("size", left))
    return placed.withColumn("last", last).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("rounds") * F.col("size") + F.col("last")).alias("taken"),
        (F.col("rounds") + ((F.col("last") > 0) & (2 * F.col("last") >= F.col("size"))).cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents of the mix with all their columns, each repeated as often as it is taken.

    Documents stay whole, so a source misses its target by half a document at most. Rows
    that share an id are taken equally often, as often as the one taken most.
    """
    key, copies = spare_name(docs, "mixed_id"), spare_name(docs, "copies_taken")
    taken = mix(docs, id_col, **settings).where("copies > 0").groupBy(text_or_empty(id_col).alias(key)).agg(F.max("copies").alias(copies))
    rows = docs.withColumn(key, text_or_empty(id_col)).join(taken, key)
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), repeats.alias(copies)).drop(copies)
