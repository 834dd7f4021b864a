"""Exact de-duplication of texts by a tree merge of sorted digest runs.

Every input partition turns its documents into sorted runs of digests in which a text
occurs once, with the best document seen for it. Runs then meet in rounds: each round
joins the runs of ``FAN_IN`` neighbouring partitions, merges them in digest order and
again keeps one row per text. A text that fills a third of the corpus therefore never
sends more than ``FAN_IN`` rows to one place. Only digests travel, not texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from basketscore.llm.tables import spare_name, stored, text_or_empty

#: Runs merged into one by each round.
FAN_IN = 32

_SPACE = b" \t\n\x0b\x0c\r"
_RUN = ["lane", "digest", "size", "chars", "id", "row", "copies"]


def normalised(text: str) -> bytes:
    """The text in UTF-8 without white space; texts with equal results are copies."""
    return text.encode("utf-8", "surrogatepass").translate(None, _SPACE)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Appends the digest, the normalised size and the code points of the last column."""
    for batch in batches:
        digests, sizes, chars = [], [], []
        for value in batch.column(batch.num_columns - 1):
            text = value.as_py()
            plain = normalised(text)
            digests.append(hashlib.sha256(plain).digest())
            sizes.append(len(plain))
            chars.append(len(text))
        columns = [*batch.columns[:-1], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(chars, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "digest", "size", "chars"])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per lane and text from rows sorted by lane, digest and preference.

    The first row of a text is its best document. Rows count as the same text when the
    whole digest and the normalised size agree. The last text of a batch is held back,
    because it may go on in the next one.
    """
    held: dict | None = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if held and all(held[k] == row[k] for k in ("lane", "digest", "size")):
                held["copies"] += row["copies"]
            else:
                if held:
                    out.append(held)
                held = row
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=batch.schema)
    if held:
        yield pa.RecordBatch.from_pylist([held], schema=batch.schema)


def _merged(runs: DataFrame, exchange: bool) -> DataFrame:
    if exchange:
        runs = runs.repartition("lane", "digest")
    best_first = runs.sortWithinPartitions("lane", "digest", "size", F.desc("chars"), F.asc_nulls_last("id"), "row")
    return best_first.mapInArrow(_merge, runs.schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they agree after removal of ASCII white space. The document with
    the most code points stays, then the one with the smallest id.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. A null text
    counts as empty; all empty texts are one group. Of rows repeated with the same id
    exactly one is kept. Among equally long texts a row without an id comes last. An empty
    table gives no rows.
    """
    rows = docs.select(
        F.spark_partition_id().alias("lane"),
        F.col(f"`{id_col}`").alias("id"),
        F.monotonically_increasing_id().alias("row"),
        text_or_empty(text_col).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    digests = stored(
        rows.mapInArrow(_digests, f"lane int, id {id_type}, row long, digest binary, size long, chars long"), "digests"
    )
    lanes = (digests.agg(F.max("lane")).first()[0] or 0) + 1
    best = _merged(digests.withColumn("copies", F.lit(1).cast("long")).select(_RUN), exchange=False)
    merging = True
    while merging:
        best = _merged(best.withColumn("lane", F.floor(F.col("lane") / FAN_IN).cast("int")), exchange=True)
        lanes = -(-lanes // FAN_IN)
        merging = lanes > 1
    best = best.select("digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size"))

    # The answer goes back by run, so that the copies of a frequent text stay spread by partition.
    answers = digests.select("lane", "digest").distinct().join(best, "digest")
    return digests.join(answers, ["lane", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


@F.pandas_udf(BinaryType())
def _digest(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: hashlib.sha256(normalised(text)).digest())


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    key, digest = spare_name(docs, "kept_id"), spare_name(docs, "kept_digest")
    kept = kept.select(text_or_empty(id_col).alias(key), F.unhex("text_sha256").alias(digest))
    marked = docs.withColumn(digest, _digest(text_or_empty(text_col))).withColumn(key, text_or_empty(id_col))
    # The merge join leaves the rows grouped by its keys, so repeated rows fall away without another shuffle.
    return marked.join(kept.hint("merge"), [key, digest], "left_semi").dropDuplicates([key, digest]).drop(key, digest)
