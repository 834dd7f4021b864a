"""How text filters interact: what each one removes, whatever order they are applied in.

Every document is tested by all filters once. Its result is one of 2 ** n combinations of
failures, so the documents of a part (such as a language) shrink to a tensor of counts with
one axis of length two per filter. A step of a filter order is a contraction of that tensor:
along each axis it selects the documents that pass, those that fail, or all. The numbers of
all orders follow from these few counts, without applying any filter again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.llm.tables import stored, text_or_empty

#: The filters of :func:`failures`: few words, repeated words, capital letters, signs, copies.
FILTERS = "ABCDE"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = b"#$%&*|"

#: Which of the documents that pass and that fail a filter are selected.
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def _tested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the texts in the last column by their digests and their failures of A to D, as bits."""
    for batch in batches:
        digests, failed = [], []
        for value in batch.column(batch.num_columns - 1).cast(pa.binary()):
            text = value.as_py()
            words = text.split()
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            fails = (
                len(words) < 100,
                100 * len(set(words)) < 80 * len(words),
                10 * capitals > len(text.decode()),
                len(text.translate(None, _SIGNS)) < len(text),
            )
            digests.append(hashlib.sha256(text).digest())
            failed.append(sum(fail << bit for bit, fail in enumerate(fails)))
        columns = [*batch.columns[:-1], pa.array(digests, pa.binary()), pa.array(failed, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "part", "digest", "failed"])


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``failed`` of every document: bit i is set if it fails ``FILTERS[i]``.

    A: fewer than 100 words. B: fewer than 80 distinct words in 100. C: more than one capital
    letter A-Z in ten characters. D: any of the signs ``#$%&*|``. E: the same text as a document
    with a smaller id.

    A null text counts as empty, a null part as the empty string. A row without an id comes
    after all others, so it fails E if any row with an id has its text. Repeated rows of one
    document are no copies of each other.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), text_or_empty(part_col).alias("part"), text_or_empty(text_col).alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    tested = stored(rows.mapInArrow(_tested, f"id {id_type}, part string, digest binary, failed int"), "failures")
    # Joined by digest and id, so that the copies of a frequent text stay spread.
    firsts = tested.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "known")
    first = (F.col("digest") == F.col("known")) & F.col("id").eqNullSafe(F.col("first"))
    copy = F.when(F.col("known").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return tested.join(firsts, first, "left").select("id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def _selected(orders: list[tuple[int, ...]], earlier: tuple, own: tuple, later: tuple) -> list[np.ndarray]:
    """For each axis, its selection in every step of every order."""
    steps = [(order, step) for order in orders for step in range(len(order))]
    selection = [
        [own if order[step] == axis else earlier if axis in order[:step] else later for order, step in steps]
        for axis in range(len(orders[0]))
    ]
    return list(np.array(selection, np.int64))


def order_table(counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """One row per filter order and step from the counts of one part.

    ``counts`` has the shape (measures, 2, ..., 2): per combination of failures the number of
    documents, then of good and of toxic ones.
    """
    n = len(filters)
    orders = list(permutations(range(n)))

    def contracted(earlier: tuple, own: tuple, later: tuple) -> np.ndarray:
        axes = [part for axis, selected in enumerate(_selected(orders, earlier, own, later)) for part in (selected, [n + 1, axis])]
        return np.einsum(counts, [n, *range(n)], *axes, [n, n + 1])

    removed = contracted(_PASS, _FAIL, _ALL)
    acting = np.array(orders).ravel()
    over_orders = np.zeros(n, np.int64)
    np.add.at(over_orders, acting, removed[0])
    return pd.DataFrame(
        {
            "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": contracted(_PASS, _PASS, _ALL)[0],
            "removed": removed[0],
            "redundant": contracted(_ALL, _FAIL, _ALL)[0] - removed[0],
            "unique_fails": contracted(_PASS, _FAIL, _PASS)[0],
            "good_lost": removed[1],
            "toxic_lost": removed[2],
            "shapley": over_orders[acting],
        }
    )


def interactions(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every filter order, per part.

    ``failed`` comes from :func:`failures`, or has its columns for other filters. ``labels`` has the ids
    (``id``) of good and toxic documents, with the booleans ``good`` and ``toxic``.

    Returns ``part``, ``filter_order``, ``step``, and numbers of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail its filter, but are gone already), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, the filter's removals summed over
    all orders. Documents without a label are neither good nor toxic; a document with several
    labels is what any of them says. An empty table gives no rows.
    """
    labelled = labels.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    counts = failed.join(labelled, "id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def table(rows: pd.DataFrame) -> pd.DataFrame:  # at most one row per combination of failures
        tensor = np.zeros((3, 2 ** len(filters)), np.int64)
        tensor[:, rows["failed"]] = rows[["docs", "good", "toxic"]].T
        # The first filter is the lowest bit and thus the last axis of the reshaped tensor.
        tensor = tensor.reshape(3, *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
        found = order_table(tensor, filters)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = ", ".join(["part string", "filter_order string", "step int", *(f"{name} long" for name in numbers)])
    return counts.groupBy("part").applyInPandas(table, schema)
