"""Cut points of the customer metrics: exact and approximate quartiles.

Exact cuts are discrete: the cut for probability ``p`` is the value at 1-based rank
``ceil(p * n)`` among the ``n`` non-NULL values, repeats counted. It is never
interpolated, so every cut is an actual value.

``percentile_disc`` would merge every distinct value in one task. That is harmless for
day counts and line counts but not for money totals, which are nearly unique per
customer. :func:`exact_cuts` therefore selects in steps that stay distributed:

1. Mergeable KLL sketches yield values around each target rank, narrowly spaced near it and
   ever wider further out. They are merged in two levels (per key and partition group,
   then per key), so no task merges sketches from every partition.
2. These values cut the metric into a few ranges, and the values of each range are counted.
   The running count tells which range holds the target rank, however far the sketch
   was off.
3. Only the values of that range, as ``(value, count)`` pairs, are ranked by a window function.
   With the sketch's usual error it is one of the narrowest ranges, with about
   ``8 * kll_rank_error(k) * n`` values (0.1% of n at the default ``k``); the next ones are ten and
   a hundred times as wide.

The answer is exact whatever the sketch says. No task sees all values of a metric, and
nothing is collected to the driver; the result is a lazy DataFrame that the scoring plan
consumes as a scalar subquery or a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)

#: Size parameter ``k`` of the KLL sketches that narrow the exact selection. Larger
#: sketches give narrower windows: each cut ranks about ``8 * kll_rank_error(k)`` of
#: the values (about 0.1% at the default).
EXACT_SKETCH_ACCURACY = 20_000

#: KLL sketch size when cuts are taken per group (for example per day): each group is a
#: slice of the data, and thousands of groups with large sketches cost more than the
#: wider windows (about 0.6% of a group) do.
GROUPED_SKETCH_ACCURACY = 4_000

#: Partition groups of the first sketch-merge level.
SKETCH_SALTS = 64


def kll_rank_error(k: int) -> float:
    """Normalized rank error of a KLL sketch of size ``k`` at 99% confidence, as
    published for the DataSketches implementation Spark uses."""
    return 2.296 / (k**0.9723)

#: KLL sketch size of the approximate method: rank error about 0.14% of n.
APPROX_ACCURACY = 2_000

#: Metric names and the metric columns they are taken from.
METRICS = (("recency", "days"), ("frequency", "frequency"), ("monetary", "total"))
#: Prefix of each metric's cut columns in a cut table (``r1``, ``r2``, ``r3`` ...).
PREFIX = {"recency": "r", "frequency": "f", "monetary": "m"}


def metric_values(metrics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Long form of the metric columns: ``by``, ``metric``, ``v`` (double), NULLs dropped."""
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("v")) for name, c in METRICS])
    long = metrics.select(*by, F.inline(pairs))
    return long.where(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_cuts(
    values: DataFrame, keys: list[str], probs=QUARTILES, accuracy: int = EXACT_SKETCH_ACCURACY, margin: float = 4.0
) -> DataFrame:
    """Exact discrete quantiles of ``v`` per ``keys``: columns ``keys``, ``k``, ``cut``.

    ``k`` is the 0-based index into ``probs``. Keys without values give no rows. The narrowest
    range around each target rank spans ``margin`` times the sketch's rank error on each side.
    """
    if not keys:
        # A literal key would be constant-folded and turn the joins below into cross
        # joins; a key produced by a generator stays an equi-join key.
        keyed = values.select("*", F.inline(F.array(F.struct(F.lit(0).alias("_all")))))
        return exact_cuts(keyed, ["_all"], probs, accuracy, margin).drop("_all")
    width = margin * kll_rank_error(accuracy)
    grid = sorted({min(1.0, max(0.0, p + side * times * width)) for p in probs for side in (-1, 1) for times in (1, 10, 100)})
    # Mergeable KLL sketches, merged in two levels: first per key and partition group,
    # then per key, so no task merges more than about max(partitions / salts, salts)
    # sketches however many partitions the values have.
    salt = F.pmod(F.spark_partition_id(), F.lit(SKETCH_SALTS)).alias("_salt")
    partial = values.groupBy(*keys, salt).agg(F.kll_sketch_agg_double("v", accuracy).alias("_sk"))
    merged = partial.groupBy(*keys).agg(F.kll_merge_agg_double("_sk", accuracy).alias("_sk"))
    bounds = F.array(*[F.kll_sketch_get_quantile_double(F.col("_sk"), F.lit(g)) for g in grid])
    # One row per key: its size is the number of groups times the number of metrics.
    joined = values.join(F.broadcast(merged.select(*keys, bounds.alias("bounds"))), keys)
    ranged = joined.select(*keys, "v", F.size(F.filter("bounds", lambda bound: bound < F.col("v"))).alias("range"))

    # A few ranges per key; the target of each cut lies in the first one whose running count reaches it.
    counts = ranged.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy(*keys)
    counts = counts.select(
        *keys, "range", "c", F.sum("c").over(whole).alias("n"), F.sum("c").over(whole.orderBy("range")).alias("reach")
    )
    targets = [F.struct(F.lit(k).alias("k"), F.ceil(F.lit(p).cast("decimal(20,10)") * F.col("n")).cast("long").alias("target")) for k, p in enumerate(probs)]
    held = counts.select(*keys, "range", (F.col("reach") - F.col("c")).alias("below"), "reach", F.inline(F.array(*targets)))
    held = held.where((F.col("below") < F.col("target")) & (F.col("target") <= F.col("reach")))
    held = held.select(*keys, "range", "k", (F.col("target") - F.col("below")).alias("rank"))

    ranked = ranged.join(F.broadcast(held), [*keys, "range"]).groupBy(*keys, "k", "v").agg(F.count(F.lit(1)).alias("c"), F.max("rank").alias("rank"))
    reach = F.sum("c").over(Window.partitionBy(*keys, "k").orderBy("v"))
    reached = ranked.withColumn("reach", reach).where(F.col("reach") >= F.col("rank"))
    return reached.groupBy(*keys, "k").agg(F.min("v").alias("cut"))


def approx_cuts(values: DataFrame, keys: list[str], probs=QUARTILES, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles per ``keys`` from mergeable KLL sketches of size
    ``accuracy``: columns ``keys``, ``k``, ``cut``.

    Each cut is an actual value; its rank is within ``kll_rank_error(accuracy) * n`` of
    ``ceil(p * n)`` with 99% confidence (about 0.14% of n at the default). Sketches
    merge in two levels as in :func:`exact_cuts`.
    """
    salt = F.pmod(F.spark_partition_id(), F.lit(SKETCH_SALTS)).alias("_salt")
    partial = values.groupBy(*keys, salt).agg(F.kll_sketch_agg_double("v", accuracy).alias("_sk"))
    merged = partial.groupBy(*keys).agg(F.kll_merge_agg_double("_sk", accuracy).alias("_sk"))
    q = F.array(*[F.kll_sketch_get_quantile_double(F.col("_sk"), F.lit(p)) for p in probs])
    return merged.select(*keys, F.posexplode(q).alias("k", "cut"))


def cut_table(cuts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pivot ``(by, metric, k, cut)`` rows into one row per ``by`` group with columns
    ``r1 r2 r3 f1 f2 f3 m1 m2 m3``. Missing metrics give NULL cuts; with no ``by`` the
    result always has exactly one row."""
    cols = []
    for name, _ in METRICS:
        for i in range(3):
            hit = (F.col("metric") == F.lit(name)) & (F.col("k") == F.lit(i))
            cols.append(F.max(F.when(hit, F.col("cut"))).alias(f"{PREFIX[name]}{i + 1}"))
    return cuts.groupBy(*by).agg(*cols)


def quartile_cuts(metrics: DataFrame, by: tuple[str, ...] = (), method: str = "exact", accuracy: int | None = None) -> DataFrame:
    """Cut table of the three metrics of ``metrics`` (see :func:`cut_table`)."""
    values = metric_values(metrics, by)
    keys = list(by) + ["metric"]
    if method == "exact":
        default = GROUPED_SKETCH_ACCURACY if by else EXACT_SKETCH_ACCURACY
        cuts = exact_cuts(values, keys, accuracy=accuracy or default)
    elif method == "approx":
        cuts = approx_cuts(values, keys, accuracy=accuracy or APPROX_ACCURACY)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    return cut_table(cuts, by)


def quartiles_by_metric(metrics: DataFrame, method: str = "exact", accuracy: int | None = None) -> DataFrame:
    """One row per metric (``recency``, ``frequency``, ``monetary``) with ``cut1``,
    ``cut2``, ``cut3`` as doubles; a metric without values has NULL cuts."""
    table = quartile_cuts(metrics, method=method, accuracy=accuracy)
    rows = [
        F.struct(
            F.lit(name).alias("metric"),
            *[F.col(f"{PREFIX[name]}{i}").alias(f"cut{i}") for i in (1, 2, 3)],
        )
        for name, _ in METRICS
    ]
    return table.select(F.inline(F.array(*rows)))
