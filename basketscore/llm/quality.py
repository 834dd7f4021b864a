"""Quality of documents from statistics of their text, learned from labels.

Random Fourier features turn the statistics into a space where a linear fit acts like one with
a Gaussian kernel. Every partition adds up its share of the normal equations, so the fit reads
all labelled documents while only sums of a fixed size are gathered. A monotone curve,
fitted on documents held back from the fit, turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from basketscore.llm.tables import stored, text_or_empty

#: Random features, and the ridge penalty per labelled document.
FEATURES = 256
PENALTY = 1e-4

_SEED = 7
_WIDTH = 6.0
_STEPS = 1000  # raw scores are counted in steps of this part of the range from 0 to 1

_LETTERS = np.zeros((6, 256))
for _row, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b" ", b"\n", bytes(range(128, 256)))):
    _LETTERS[_row, list(_bytes)] = 1
_SIGNS = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"?-()" for b in range(256)], float)


def statistics(text: str) -> list[float]:
    """Shares of kinds of characters, lengths and repetition in a text."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    words = data.split()
    lines = data.split(b"\n")
    n = max(1, len(words))
    return [
        *(_LETTERS @ counts),
        counts @ _SIGNS,
        np.log1p(len(words)),
        min(len(data) / n, 50.0),
        len(set(words)) / n * np.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(len(data) / len(lines)),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """:func:`statistics` of every text."""
    return texts.map(statistics)


def _project(values: np.ndarray, centre: np.ndarray, spread: np.ndarray, features: int) -> np.ndarray:
    """The random Fourier features of rows of statistics, and a constant."""
    random = np.random.default_rng(_SEED)
    directions = random.normal(size=(values.shape[1], features)) / _WIDTH
    phases = random.uniform(0, 2 * np.pi, features)
    waves = np.cos((values - centre) / spread @ directions + phases) * np.sqrt(2 / features)
    return np.hstack([waves, np.ones((len(values), 1))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; small enough to send to every task."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # raw scores in order, and the probability at each
    probability: np.ndarray

    def raw_scores(self, values: pd.Series) -> np.ndarray:
        if not len(values):
            return np.zeros(0)
        return _project(np.stack(values.to_list()), self.centre, self.spread, len(self.weights) - 1) @ self.weights

    def score(self, values: Column) -> Column:
        """Probability that a document with these statistics is good."""

        @F.pandas_udf(DoubleType())
        def run(rows: pd.Series) -> pd.Series:
            return pd.Series(np.interp(self.raw_scores(rows), self.raw, self.probability))

        return run(values)


def _monotone(raw: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling neighbours that are out of order.

    Each pool counts half a good and half a bad document more, which keeps the
    probabilities off 0 and 1.
    """
    pools: list[list[float]] = []
    for x, g, n in zip(raw, good, count):
        pools.append([x * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([x / n for x, _, n in pools]), np.array([(g + 0.5) / (n + 1) for _, g, n in pools])


def fit(labelled: DataFrame, features: int = FEATURES, penalty: float = PENALTY) -> QualityModel:
    """Fits all rows of ``statistics``, ``label`` (1: good) and ``part`` (0 to 4).

    Part 0 calibrates, the others are fitted. Without rows to calibrate on, raw scores
    count as probabilities; without rows to fit, every document gets 0.5.
    """
    fitted = labelled.where("part > 0")
    size = len(statistics(""))
    value = [F.col("statistics")[i] for i in range(size)]
    moments = fitted.agg(F.count("*"), *(F.avg(v) for v in value), *(F.stddev_pop(v) for v in value)).first()
    if not moments[0]:
        flat = np.zeros(size)
        return QualityModel(flat, flat + 1, np.zeros(features + 1), np.array([0.0]), np.array([0.5]))
    centre, spread = np.array(moments[1 : size + 1]), np.array(moments[size + 1 :]) + 1e-6

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for rows in batches:
            if len(rows):
                x = _project(np.stack(rows["statistics"].to_list()), centre, spread, features)
                total += x.T @ np.hstack([x, rows[["label"]].to_numpy(float)])
        yield pd.DataFrame({"row": range(features + 1), "sums": list(total)})

    shares = fitted.select("statistics", "label").mapInPandas(add_up, "row int, sums array<double>")
    cells = shares.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column").agg(F.sum("value").alias("value"))
    sums = np.zeros((features + 1, features + 2))
    gathered = cells.toPandas()
    sums[gathered["row"], gathered["column"]] = gathered["value"]
    weights = np.linalg.solve(sums[:, :-1] + penalty * moments[0] * np.eye(features + 1), sums[:, -1])

    model = QualityModel(centre, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    step = F.round(F.least(F.greatest(model.score(F.col("statistics")), F.lit(0.0)), F.lit(1.0)) * _STEPS)
    curve = (
        labelled.where("part = 0").groupBy(step.alias("step")).agg(F.sum("label").alias("good"), F.count("*").alias("n")).toPandas()
    ).sort_values("step")
    if len(curve):
        raw, probability = _monotone(*(curve[c].to_numpy(float) for c in ("step", "good", "n")))
        return QualityModel(centre, spread, weights, raw / _STEPS, probability)
    return model


def label_rows(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows for :func:`fit` from documents with ``statistics`` and their labels (the id and ``label``)."""
    known = labels.where(F.col("label").isNotNull()).select(F.col(id_col), F.col("label").cast("int").alias("label"))
    part = F.pmod(F.xxhash64(id_col), F.lit(5))
    return measured.select(id_col, "statistics").join(known, id_col).select("statistics", "label", part.alias("part"))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The quality of every whole document: the id and ``score`` (0 to 1, higher is better).

    ``labels`` holds the id and ``label`` (1: good) of the documents to learn from. Null texts count as
    empty, and empty texts are scored by their statistics like any other. Repeated rows and
    rows without an id are scored too. An empty table gives no rows.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), text_statistics(text_or_empty(text_col)).alias("statistics"))
    measured = stored(rows, "text-statistics")
    model = fit(label_rows(measured, labels, id_col))
    return measured.select(id_col, model.score(F.col("statistics")).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents with a score of ``least`` or more, with all their columns.

    Texts are judged where they are read; only statistics and sums move between machines.
    """
    measured = text_statistics(text_or_empty(text_col))
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), measured.alias("statistics"))
    model = fit(stored(label_rows(rows, labels, id_col), "labelled-statistics"))
    return docs.where(model.score(measured) >= least)
