"""Approximate nearest neighbours by cosine with pruned graphs.

Vectors are spread over shards of bounded size. In each shard a directed graph links every
vector to near ones in different directions: a greedy search proposes candidates, and a
candidate is dropped when a chosen neighbour is closer to it, by some slack, than the vector
itself is. A query walks the graph of every shard, keeping a beam of the best vectors met.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketscore.llm.tables import stored

#: Vectors in a shard, links of a vector, vectors in a beam, and slack in pruning.
SHARD = 8192
LINKS = 32
BEAM = 64
SLACK = 1.2

#: Queries that visit a shard together.
QUERY_BLOCK = 4096

_BATCH = 256
_AT_ONCE = 4

_ENTRY = 2.0**-16  # steps of a unit vector's numbers within which vectors share an entry of the index
_EQUAL = 2.0**-40  # and within which they count as one direction


def _nearest(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances from each query to its row of points; infinite where an id is -1."""
    near = 2 - 2 * np.einsum("qcd,qd->qc", points[ids], queries)
    return np.where(ids < 0, np.inf, near)


def walk(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The best vectors met on a greedy walk from vector 0, nearest first, with their distances.

    All queries step together. A walk ends when every vector in its beam has been followed.
    """
    rows = np.arange(len(queries))[:, None]
    ids = np.full((len(queries), beam), -1)
    ids[:, 0] = 0
    far = _nearest(points, ids, queries)
    followed = ids < 0
    met = np.zeros((len(queries), len(points)), bool)
    met[:, 0] = True
    while not followed.all():
        step = np.argsort(np.where(followed, np.inf, far), axis=1)[:, :_AT_ONCE]
        start = np.where(followed[rows, step], -1, ids[rows, step])
        followed[rows, step] = True
        new = np.where(start[:, :, None] < 0, -1, graph[start]).reshape(len(queries), -1)
        new[met[rows, new]] = -1
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        row, column = np.nonzero(new >= 0)
        met[row, new[row, column]] = True
        ids, far, followed = (
            np.hstack(both) for both in ((ids, new), (far, _nearest(points, new, queries)), (followed, new < 0))
        )
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, followed = ids[rows, best], far[rows, best], followed[rows, best]
    return ids, far


def prune(points: np.ndarray, own: np.ndarray, ids: np.ndarray, links: int, slack: float) -> np.ndarray:
    """Up to ``links`` of the candidates ``ids`` of each vector in ``own``, near and in different directions."""
    ids = np.sort(np.where(ids == own[:, None], -1, ids), axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    far = _nearest(points, ids, points[own])
    order = np.argsort(far, axis=1)
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    near = points[ids]
    between = 2 - 2 * near @ near.transpose(0, 2, 1)
    left = ids >= 0
    rows = np.arange(len(own))
    chosen = np.full((len(own), links), -1)
    for link in range(links):
        if not left.any():
            break
        pick = left.argmax(axis=1)
        some = left[rows, pick]
        chosen[some, link] = ids[rows, pick][some]
        left[rows, pick] = False
        left &= ~(some[:, None] & (slack * between[rows, pick] <= far))
    return chosen


def build(points: np.ndarray, links: int = LINKS, beam: int = BEAM, slack: float = SLACK) -> np.ndarray:
    """The graph over unit vectors: a row of ids for each, -1 where it has fewer links.

    Starts from random links and improves them vector by vector, in batches; each new link
    is offered to its target as well.
    """
    count = len(points)
    random = np.random.default_rng(count)
    graph = random.integers(0, count, (count, links))
    for start in range(0, count, _BATCH):
        own = np.arange(start, min(count, start + _BATCH))
        ids, _ = walk(points, graph, points[own], beam)
        graph[own] = prune(points, own, np.hstack([ids, graph[own]]), links, slack)
        target = graph[own].ravel()
        source = np.repeat(own, links)[target >= 0]
        target = target[target >= 0]
        nearness = np.einsum("ed,ed->e", points[source], points[target])
        order = np.lexsort((-nearness, target))
        source, target = source[order], target[order]
        targets, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        offers = np.full((len(targets), links), -1)
        fits = place < links
        offers[np.searchsorted(targets, target[fits]), place[fits]] = source[fits]
        graph[targets] = prune(points, targets, np.hstack([graph[targets], offers]), links, slack)
    return graph


def _divided(vector: Column, size: Column) -> Column:
    return F.transform(F.array(size), lambda own: F.transform(vector, lambda x: x / own))[0]  # works the size out once


def _direction(vector: Column) -> Column:
    """The unit vector; dividing by the largest number first keeps the squares in range."""
    scaled = _divided(vector, F.array_max(F.transform(vector, F.abs)))
    return _divided(scaled, F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)))


def _steps(vector: Column, step: float) -> Column:
    return F.transform(vector, lambda x: F.rint(x / step).cast("long"))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard: int = SHARD,
    links: int = LINKS,
    beam: int = BEAM,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine.

    ``is_query`` tells which rows are queries; candidates are all rows but the query's own.
    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the cosine of the original vectors in
    double precision. Equal scores are ordered by id.

    Rows without an id, and vectors that are null, zero or hold a null or a number that is
    not finite, take no part. Only vectors of one length are compared. Vectors of
    (almost) one direction share an entry of the index and are scored one by one; of those with the same
    direction only the smallest ids that an answer can need are kept. Repeated rows count once.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where("id is not null and vector is not null")
        .where(F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False)))
    )
    rows = rows.withColumn("vector", _direction(value)).withColumn("direction", _steps(value, _EQUAL))
    smallest = rows.withColumn("place", F.dense_rank().over(Window.partitionBy("direction").orderBy("id"))).where(F.col("place") <= k + 1)
    members = smallest.groupBy("direction").agg(F.array_sort(F.collect_set("id")).alias("ids"), F.min_by("vector", "id").alias("vector"))
    groups = members.groupBy(_steps(value, _ENTRY)).agg(F.array_sort(F.collect_list(F.struct("ids", "vector"))).alias("members"))
    entries = stored(
        groups.select(
            F.monotonically_increasing_id().alias("entry"),
            F.flatten("members.vector").alias("vectors"),
            F.flatten("members.ids").alias("ids"),
            F.transform("members.ids", F.size).alias("counts"),
            F.size(F.col("members")[0]["vector"]).alias("length"),
        ),
        "vectors",
    )
    asking = rows.where("asks").groupBy("direction").agg(F.min_by("vector", "id").alias("vector"))
    asked = stored(asking.select(F.monotonically_increasing_id().alias("entry"), "direction", "vector", F.size("vector").alias("length")), "asked")
    questions = stored(rows.where("asks").select("id", "direction").distinct().join(asked, "direction").select("entry", "id"), "queries")

    shards = max(1, -(-entries.count() // shard))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def points_of(part: pd.DataFrame) -> np.ndarray:
        return np.stack([own[:length] for own, length in zip(part["vectors"], part["length"])]).astype(np.float32)

    def index(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("entry")
        part["links"] = list(build(points_of(part), links, beam))
        part["place"] = range(len(part))
        return part

    place = F.pmod(F.xxhash64("entry"), F.lit(shards))
    kind = entries.schema["ids"].dataType.simpleString()
    indexed = entries.withColumn("shard", place).groupBy("length", "shard").applyInPandas(
        index, f"entry long, vectors array<double>, ids {kind}, counts array<int>, length int, shard long, links array<long>, place long"
    )

    def search(part: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"entry": [], "id": [], "score": []}
        if len(part) and len(queries):
            part = part.sort_values("place")
            points, graph = points_of(part), np.stack(part["links"])
            exact = np.concatenate(list(part["vectors"])).reshape(-1, points.shape[1])
            first = np.cumsum([0, *map(len, part["counts"])])
            ids = np.split(np.concatenate(list(part["ids"])), np.cumsum(np.concatenate(list(part["counts"])))[:-1])
            slack = 4 * _ENTRY * points.shape[1] ** 0.5 + 1e-5  # by which a member may be nearer than its entry
            for start in range(0, len(queries), _BATCH):
                batch = queries.iloc[start : start + _BATCH]
                asking = np.stack(batch["vector"])
                best, far = walk(points, graph, asking.astype(np.float32), beam)
                for entry, query, near, apart in zip(batch["entry"], asking, best, far):
                    near = near[(near >= 0) & (apart <= apart[min(k, len(apart) - 1)] + slack)]
                    own = np.concatenate([np.arange(first[at], first[at + 1]) for at in near])
                    scores = exact[own] @ query
                    equal = np.round(scores, 12)
                    needed = equal >= np.sort(equal)[-min(k + 1, len(equal))]
                    for at, score in zip(own[needed], scores[needed]):
                        found["entry"] += [entry] * len(ids[at])
                        found["id"] += list(ids[at])
                        found["score"] += [score] * len(ids[at])
        return pd.DataFrame(found)

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    visits = asked.select("entry", "vector", "length", every_shard.alias("shard"), F.pmod(F.hash("entry"), F.lit(blocks)).alias("block"))
    met = (
        indexed.withColumn("block", every_block)
        .groupBy("length", "shard", "block")
        .cogroup(visits.groupBy("length", "shard", "block"))
        .applyInPandas(search, f"entry long, id {entries.schema['ids'].dataType.elementType.simpleString()}, score double")
    )
    top = met.withColumn("rank", F.row_number().over(Window.partitionBy("entry").orderBy(F.round("score", 12).desc(), "id"))).where(F.col("rank") <= k + 1)
    answers = questions.withColumnRenamed("id", "query_id").join(top.drop("rank"), "entry").where("id != query_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
