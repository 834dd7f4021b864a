"""The result table: scored rows stored as text with a row id.

Each scoring run appends one row per customer. Rows are text in storage, so reading
them back types every column, and nothing marks which run wrote a row: the row id
rises in append order, which is what "latest" and "previous" are based on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketscore.catalog import stored
from basketscore.functions.dates import day_text
from basketscore.functions.money import cents_text

TEXT_COLUMNS = (
    "customer_id",
    "purchase_date",
    "total_price",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "RFM_score",
)

_STORED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def typed_results(stored: DataFrame) -> DataFrame:
    """Result rows with typed columns: ``purchase_date`` a date (from text of the form
    ``yyyy-MM-dd HH:mm:ss``), ``total_price`` a double, scores ints; unreadable text
    gives NULL."""
    day = F.when(
        F.col("purchase_date").rlike(_STORED_TIME), F.try_to_date(F.substring("purchase_date", 1, 10), "yyyy-MM-dd")
    )
    return stored.select(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        "customer_id",
        day.alias("purchase_date"),
        F.col("total_price").try_cast("double").alias("total_price"),
        F.col("recency_score").try_cast("int").alias("recency_score"),
        F.col("frequency_score").try_cast("int").alias("frequency_score"),
        F.col("monetary_score").try_cast("int").alias("monetary_score"),
        "RFM_score",
    )


def latest_scores(stored: DataFrame) -> DataFrame:
    """The most recently appended row of each customer, typed.

    ``max_by`` aggregates partially before the shuffle, so a customer with very many
    rows costs one partial row per input partition.
    """
    typed = typed_results(stored)
    cols = typed.columns
    latest = typed.groupBy("customer_id").agg(F.max_by(F.struct(*cols), F.col("transaction_id")).alias("r"))
    return latest.select("r.*")


def retry_duplicates(stored: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but the id (NULLs equal), with their count
    and smallest and largest id."""
    return (
        stored.groupBy(*TEXT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
        )
        .where(F.col("copies") > 1)
    )


def score_migration(stored: DataFrame) -> DataFrame:
    """How many customers moved from each RFM code to each other code between their
    previous and latest stored score.

    Retried copies collapse to the smallest id first. The latest row per customer comes
    from one partial aggregation; the previous row from a second aggregation over the
    rows below that id, after an equi-join on the customer that adaptive execution
    splits when one customer holds many rows.
    """
    distinct_rows = stored.groupBy(*TEXT_COLUMNS).agg(F.min("transaction_id").alias("transaction_id"))
    latest = distinct_rows.groupBy("customer_id").agg(
        F.max("transaction_id").alias("last_id"),
        F.max_by("RFM_score", "transaction_id").alias("to_code"),
    )
    earlier = distinct_rows.join(latest, "customer_id").where(F.col("transaction_id") < F.col("last_id"))
    previous = earlier.groupBy("customer_id").agg(F.max_by("RFM_score", "transaction_id").alias("from_code"))
    moves = previous.join(latest, "customer_id")
    return moves.groupBy("from_code", "to_code").agg(F.count("*").alias("customers"))


def result_text(scored: DataFrame) -> DataFrame:
    """Scored customers as the result table stores them: every column text.

    ``purchase_date`` as ``yyyy-MM-dd 00:00:00``, ``total_price`` with exactly two
    decimals (from the exact ``total`` when present), scores as single digits.
    """
    total = F.col("total") if "total" in scored.columns else F.col("total_price").try_cast("decimal(38,2)")
    return scored.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        day_text(F.col("purchase_date")).alias("purchase_date"),
        cents_text(total).alias("total_price"),
        F.col("recency_score").cast("string").alias("recency_score"),
        F.col("frequency_score").cast("string").alias("frequency_score"),
        F.col("monetary_score").cast("string").alias("monetary_score"),
        F.col("RFM_score").cast("string").alias("RFM_score"),
    )


#: Fewest hash buckets used to number rows; each bucket is ranked by one task.
NUMBERING_BUCKETS = 1024


def numbering_buckets(rows: DataFrame) -> int:
    """At least :data:`NUMBERING_BUCKETS`, and four per shuffle partition of the session,
    so each rank task stays small as a cluster is sized for more data."""
    try:
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        partitions = 0
    return max(NUMBERING_BUCKETS, 4 * partitions)


def with_consecutive_ids(rows: DataFrame, keys: list[str], after, buckets: int | None = None) -> DataFrame:
    """Number ``rows`` ``after + 1, after + 2, ...`` without a global sort.

    Rows are spread over ``buckets`` hash buckets of ``keys``. A count per bucket (one
    row per bucket) gives each bucket's offset by a prefix sum, and a rank by ``keys``
    inside each bucket gives the rest. With unique ``keys`` the numbering is
    deterministic, so a recomputed partition gets the same ids. ``after`` is an
    integer or a one-value column such as a scalar subquery.

    The rows are stored first, so counting and ranking see the same ones and their source
    is computed once.
    """
    rows = stored(rows, "unnumbered")
    buckets = buckets or numbering_buckets(rows)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    staged = rows.withColumn("_b", bucket)
    sizes = staged.groupBy("_b").agg(F.count("*").alias("_n"))
    # At most ``buckets`` rows: the prefix sum over buckets is a small window.
    offsets = sizes.select(
        "_b", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    ).fillna(0, subset=["_before"])
    ranked = staged.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(*keys)))
    base = F.lit(after) if isinstance(after, int) else after
    numbered = ranked.join(F.broadcast(offsets), "_b")
    ident = (base + F.col("_before") + F.col("_r")).cast("long")
    return numbered.select(ident.alias("transaction_id"), *rows.columns)


def next_result_rows(scored: DataFrame, existing: DataFrame) -> DataFrame:
    """New result-table rows for ``scored``: text columns and ids continuing after the
    largest id of ``existing`` (0 when it is empty), one per customer."""
    after = existing.select(F.coalesce(F.max("transaction_id"), F.lit(0)).cast("long")).scalar()
    return with_consecutive_ids(result_text(scored), ["customer_id"], after)
