"""One function per corpus job over a folder of tables, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscore.llm import (
    byte_bpe,
    chats,
    exact_dedup,
    fill_middle,
    filter_audit,
    mixing,
    neighbours,
    quality,
    secrets,
    simhash,
    token_counts,
    toxicity,
    urls,
)
from basketscore.llm.tables import fold, read


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their targets."""
    return mixing.mix(read(spark, root, "documents")).drop("copies")


def token_ranks(path: str | None = None) -> bytes:
    """The tokenizer's ranks, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again.

    Returns the number of tokens and digests of the ids (in decimal, joined by spaces) and of
    the decoded bytes.
    """
    ranks = token_ranks(ranks_path)
    decoded = byte_bpe.decode(byte_bpe.encode(read(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _labels(spark: SparkSession, root: str, label: str, folds: int, held_out: int) -> DataFrame:
    """The labels of all documents outside the held-out fold."""
    labels = read(spark, root, "labels").where(fold("doc_id", folds) != held_out)
    return labels.select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, root, "documents")
    scores = toxicity.score(docs, toxicity.fit(docs, _labels(spark, root, "toxic", 4, held_out=2)))
    return scores.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "offending",
    )


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels to learn from; a third of the documents is held out."""
    return _labels(spark, root, "quality", 3, held_out=1)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from learning."""
    scores = quality.score(read(spark, root, "documents"), quality_labels(spark, root))
    return scores.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, as training text."""
    return chats.longest_chats(read(spark, root, "conversations"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rules or by the language models."""
    return urls.judge(read(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate for a secret in the documents, with the forest's opinion of it."""
    return secrets.scan(read(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language, at every step of every order."""
    labels = read(spark, root, "labels")
    labels = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.interactions(filter_audit.failures(read(spark, root, "documents")), labels)


def moved_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training.

    Returns digests of the moved text and of the text restored from it.
    """
    found = fill_middle.restore(fill_middle.fill_middle(read(spark, root, "documents")))
    return found.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )


def token_totals(spark: SparkSession, root: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """The number of tokens of every document, and whether it is over ``limit``.

    The tokenizer is by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(read(spark, root, "documents"), token_counts.read_tokenizer(path))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
