"""Toxicity of documents and their sentences, learned from labels of whole documents.

A document is toxic when at least one of its sentences is. Each sentence gets a probability
from the words in it, and a noisy-or joins them: the document is clean only if every
sentence is. A sentence without any suspicious word adds nothing, so length alone makes no text
toxic. Training fits the word weights so that this agrees with the document labels, so
the sentences that made a document toxic are found without any label on a sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import exp, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.llm.tables import text_or_empty

#: Labelled documents that training reads at most, chosen by a hash of the id.
TRAINING_DOCS = 6_000

_STEPS = 150
_RATE = 0.1
_HIDDEN = 0.5  # part of the words that each step leaves out
_PROOF = 1  # documents that a feature must explain to get any weight
_START = -7.0
_UNEXPLAINED = -4.0  # high enough that words found everywhere get no weight in its place
_SEEN = 5  # documents that a feature must occur in
_SMALLEST = 0.5  # lower weights say next to nothing, but on frequent words they add up in a long text
_REMEMBERED = 500_000
_SPAN = re.compile(r"(?:[^.!?\n]|[.!?](?!\s))+[.!?\n]*")
_WORD = re.compile(r"[^\W\d_]+")


def sentences(text: str) -> Iterator[tuple[int, str]]:
    """The sentences of a text with their offsets in characters."""
    return ((found.start(), found.group()) for found in _SPAN.finditer(text))


def features(word: str) -> list[str]:
    """What a word is judged by: itself, and how it begins if it is long."""
    return [word, *(word[:n] + "~" for n in range(4, min(len(word), 9)))]


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def train(texts: Iterable[str], labels: Iterable[int]) -> dict[str, float]:
    """Weights by feature, and under the empty name the base that the weights of a sentence add to.

    Follows the gradient of the likelihood of the document labels under the noisy-or. Words only
    ever speak for toxicity, and a penalty keeps weight from those that would explain but a
    few labels, which may be wrong. Labels that no word explains are left to one term per document, which
    scoring leaves out. Each step sees only part of the words, so that a toxic word
    is learned even where others beside it explain the label.
    """
    words: dict[str, int] = {}
    of_word: list[int] = []  # one entry for each distinct word in a sentence
    in_sentence: list[int] = []
    of_doc: list[int] = []  # one entry a sentence
    labels = np.array(list(labels), float)
    for doc, text in enumerate(texts):
        for _, sentence in sentences(text.lower()):
            found = {words.setdefault(word, len(words)) for word in _WORD.findall(sentence)}
            of_word.extend(found)
            in_sentence.extend([len(of_doc)] * len(found))
            of_doc.append(doc)
    names: dict[str, int] = {}
    parts = [[names.setdefault(part, len(names)) for part in features(word)] for word in words]
    feature = np.array([part for own in parts for part in own], np.int32)
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(own) for own in parts])
    of_word, in_sentence, of_doc = (np.array(x, np.int32) for x in (of_word, in_sentence, of_doc))
    in_docs = np.unique(of_doc[in_sentence].astype(np.int64) * len(words) + of_word) % max(1, len(words))
    seen = np.bincount(feature, np.bincount(in_docs, minlength=len(words))[owner], len(names)) >= _SEEN
    feature, owner = feature[seen[feature]], owner[seen[feature]]

    random = np.random.default_rng(len(labels))
    weights, unexplained = np.zeros(len(names)), _UNEXPLAINED
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, _STEPS + 1 if len(labels) else 1):
        shown = random.random(len(of_word)) >= _HIDDEN
        word, at = of_word[shown], in_sentence[shown]
        by_word = np.bincount(owner, weights[feature], len(words))
        score = _START + np.bincount(at, by_word[word], len(of_doc))
        clean = _softplus(unexplained) + np.bincount(of_doc, _softplus(score) - _softplus(_START), len(labels))  # minus the log of the chance of no toxic sentence
        pull = np.where(labels > 0, -1 / np.expm1(np.maximum(clean, 1e-9)), 1.0)
        slope = pull[of_doc] / (1 + np.exp(-score)) / len(labels)
        to_word = np.bincount(word, slope[at], len(words))
        slopes = np.append(np.bincount(feature, to_word[owner], len(names)) + _PROOF / len(labels), pull.mean() / (1 + np.exp(-unexplained)))
        mean = 0.9 * mean + 0.1 * slopes
        square = 0.99 * square + 0.01 * slopes**2
        move = _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights, unexplained = np.maximum(weights - move[:-1], 0), unexplained - move[-1]

    # With all words in view the scores are too high; one factor and the base weight set that right.
    by_sentence = np.bincount(in_sentence, np.bincount(owner, weights[feature], len(words))[of_word], len(of_doc))
    factor, base, settings = 1.0, _START, [(a, b) for a in np.arange(0.3, 1.3, 0.1) for b in np.arange(-11.0, -3.0, 0.5)]
    if len(labels):
        losses = []
        for a, b in settings:
            clean = _softplus(unexplained) + np.bincount(of_doc, _softplus(b + a * by_sentence) - _softplus(b), len(labels))
            losses.append(np.where(labels > 0, -np.log(-np.expm1(-clean)), clean).sum())
        factor, base = settings[int(np.argmin(losses))]
    weights = factor * weights
    return {"": float(base)} | {name: float(weights[i]) for name, i in names.items() if abs(weights[i]) >= _SMALLEST}


class Scorer:
    """Scores texts with trained weights, remembering the words it has met."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.words: dict[str, float] = {}

    def _word(self, word: str) -> float:
        score = self.words.get(word)
        if score is None:
            if len(self.words) >= _REMEMBERED:
                self.words.clear()
            score = self.words[word] = sum(self.weights.get(part, 0.0) for part in features(word))
        return score

    def score(self, text: str) -> tuple[float, list[tuple[int, float]]]:
        """The probability that a text is toxic, and the sentences that more likely are than not."""
        clean, offending, base = 0.0, [], self.weights.get("", _START)
        for start, sentence in sentences(text):
            weight = sum(map(self._word, set(_WORD.findall(sentence.lower()))))
            if not weight:
                continue
            z = base + weight
            clean += (log1p(exp(z)) if z < 30 else z) - log1p(exp(base))
            if z >= 0:
                offending.append((start, 1 / (1 + exp(-z))))
        return 1 - exp(-clean), offending


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = TRAINING_DOCS) -> dict[str, float]:
    """Word weights learned from documents and their labels (the id and ``label``, 1: toxic).

    Reads ``most`` labelled documents at most, so one task can hold them. Rows without a label or an
    id don't count. Without any labels no text is toxic.
    """
    chosen = (
        labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled_id"), F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(most)
    )
    texts = docs.select(F.col(f"`{id_col}`").alias("labelled_id"), text_or_empty(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "labelled_id").repartition(1).sortWithinPartitions("labelled_id", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        yield pd.DataFrame(train(rows["text"], rows["label"]).items(), columns=["feature", "weight"])

    return {row.feature: row.weight for row in sample.mapInPandas(run, "feature string, weight double").collect()}


def score(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The toxicity of every whole document: the id, ``score`` (0 to 1) and ``offending``.

    ``offending`` lists the sentences that are more likely toxic than not, with their offset in
    characters and their own score. A null or empty text has score 0. Repeated rows and
    rows without an id are scored like any other.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), text_or_empty(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(weights)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores, found = [], []
            for text in batch.column(1):
                value, sentences_found = scorer.score(text.as_py())
                scores.append(value)
                found.append([{"start": start, "score": own} for start, own in sentences_found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(found, kind)], [id_col, "score", "offending"]
            )

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, score double, offending array<struct<start: int, score: double>>")
