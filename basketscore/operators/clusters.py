"""Groups of customers with similar recency, frequency and money spent.

Scores by quartiles part customers who lie just beside a cut. Here customers are points on
logarithmic, equally scaled axes, and k-means finds the groups. It starts from the best of several
solutions for a sample of bounded size. All further steps read every point: each step
aggregates one row per cluster, so only ``k`` small rows reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketscore.catalog import stored

#: Points that the first centers are taken from.
SAMPLE = 5_000

#: Sets of starting centers tried on the sample.
STARTS = 20

#: Share of points that may lie nearer to another cluster's center than to their own.
MISPLACED = 0.001

#: Passes over all points at most.
PASSES = 100

AXES = ("days", "frequency", "total_price")


def _scaled(metrics: DataFrame) -> DataFrame:
    """``customer_id`` and ``point``: signed logarithms of the metrics, with mean 0 and deviation 1.

    A metric that is the same for everybody becomes 0. ``point`` is NULL where a metric is missing.
    """
    logs = [(F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double")))).alias(c) for c in AXES]
    whole = F.col("days").isNotNull() & F.col("total_price").isNotNull()
    points = stored(metrics.where(F.col("customer_id").isNotNull()).select("customer_id", whole.alias("whole"), *logs), "points")
    stats = points.where("whole").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in AXES for f in (F.mean, F.stddev_pop))).first()
    scaled = [
        (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"stddev_pop_{c}"]) if (stats[f"stddev_pop_{c}"] or 0) > 1e-9 else F.lit(0.0)
        for c in AXES
    ]
    return points.select("customer_id", F.when(F.col("whole"), F.array(*scaled)).alias("point"))


def _start(sample: np.ndarray, k: int, starts: int) -> np.ndarray:
    """The best centers for a sample from several random starts, spread by distance."""
    best, best_cost = sample[:1], np.inf
    for seed in range(starts):
        rng = np.random.default_rng(seed)
        centers = sample[rng.integers(len(sample), size=1)]
        while len(centers) < k:
            far = ((sample[:, None] - centers) ** 2).sum(2).min(1)
            if not far.any():
                break
            centers = np.vstack([centers, sample[rng.choice(len(sample), p=far / far.sum())]])
        for _ in range(50):
            nearest = ((sample[:, None] - centers) ** 2).sum(2).argmin(1)
            centers = np.array([sample[nearest == i].mean(0) if (nearest == i).any() else centers[i] for i in range(len(centers))])
        cost = ((sample[:, None] - centers) ** 2).sum(2).min(1).sum()
        if cost < best_cost:
            best, best_cost = centers, cost
    return best


def _nearest(centers: np.ndarray) -> Column:
    """The squared distance to the nearest center and that center's number."""
    point = F.col("point")
    options = []
    for number, center in enumerate(centers.tolist()):
        distance = sum(((point[axis] - F.lit(value)) * (point[axis] - F.lit(value)) for axis, value in enumerate(center)), F.lit(0.0))
        options.append(F.struct(distance.alias("distance"), F.lit(number).alias("cluster")))
    return F.array_min(F.array(*options))


def customer_clusters(metrics: DataFrame, k: int = 4) -> DataFrame:
    """The cluster, 0 to ``k - 1``, of every customer in ``metrics`` (see ``metrics.customer_metrics``).

    A cluster's center is the mean of its points; at most ``MISPLACED`` of all points are nearer to another
    center. Customers without a valid date or amount have a NULL cluster, and the group of lines without
    a customer is left out. With fewer different points than ``k``, each one is a cluster.
    """
    points = _scaled(metrics)
    whole = points.where(F.col("point").isNotNull())
    sample = whole.orderBy(F.xxhash64("customer_id"), "customer_id").select("point").limit(SAMPLE).collect()
    if not sample:
        return points.select("customer_id", F.lit(None).cast("int").alias("cluster"))

    centers, before = _start(np.array([row.point for row in sample]), k, STARTS), None
    for _ in range(PASSES):
        # ``centers`` are the means of the clusters that the centers before them gave.
        own = _nearest(centers)
        moved = F.lit(1) if before is None else (_nearest(before)["cluster"] != own["cluster"]).cast("int")
        rows = whole.select("point", own.alias("own"), moved.alias("moved")).groupBy("own.cluster").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("moved").alias("moved"),
            F.array(*(F.mean(F.col("point")[axis]) for axis in range(len(AXES)))).alias("mean"),
            F.max(F.struct("own.distance", "point")).alias("farthest"),
        ).collect()
        if sum(row.moved for row in rows) <= MISPLACED * sum(row.n for row in rows):
            return points.select("customer_id", F.when(F.col("point").isNotNull(), _nearest(before)["cluster"]).alias("cluster"))
        means = np.array([row["mean"] for row in sorted(rows, key=lambda row: row.cluster)])
        # An empty cluster starts again at the point that is farthest from its center.
        spare = sorted((row.farthest for row in rows if row.farthest.distance > 1e-12), reverse=True)[: k - len(rows)]
        before = centers if len(rows) == len(centers) and not spare else None
        centers = np.vstack([means, *([point.point] for point in spare)])
    raise RuntimeError(f"no stable clusters after {PASSES} passes")
