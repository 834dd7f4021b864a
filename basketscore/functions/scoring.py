"""Bucketing rules that turn a metric and three cut points into a score from 1 to 4.

A value equal to a cut takes the bucket of that cut. A NULL value or NULL cut falls
through to the last branch: recency 1, frequency 4, monetary 4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_fewer_is_better(value: Column, cut1: Column, cut2: Column, cut3: Column) -> Column:
    """Recency rule: ``<= cut1`` gives 4, ``<= cut2`` 3, ``<= cut3`` 2, else 1."""
    return (
        F.when(value <= cut1, F.lit(4))
        .when(value <= cut2, F.lit(3))
        .when(value <= cut3, F.lit(2))
        .otherwise(F.lit(1))
    )


def score_more_is_better(value: Column, cut1: Column, cut2: Column, cut3: Column) -> Column:
    """Frequency and monetary rule: ``<= cut1`` gives 1, ``<= cut2`` 2, ``<= cut3`` 3, else 4."""
    return (
        F.when(value <= cut1, F.lit(1))
        .when(value <= cut2, F.lit(2))
        .when(value <= cut3, F.lit(3))
        .otherwise(F.lit(4))
    )


def rfm_code(recency: Column, frequency: Column, monetary: Column) -> Column:
    """The three scores as digits in R, F, M order, e.g. ``"413"``."""
    return F.concat(recency.cast("string"), frequency.cast("string"), monetary.cast("string"))
