"""The result table: append scored customers as text rows with increasing ids.

Two stores are supported: a Parquet folder (the default, and what the tests use) and a
JDBC table. Both are append-only. Ids continue after the largest stored id; they are
assigned without a global sort and deterministically, so a recomputed task writes the
same ids (see ``operators.results.with_consecutive_ids``).

A JDBC append is at least once: if a task fails after some rows were inserted, the
retried task inserts them again, which shows up as retry duplicates. The Parquet store
commits each append as one job into its own ``batch=<key>`` folder, so a failed append
leaves no rows behind and a repeated key (a replayed micro-batch) is stored once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketscore.catalog import matching_paths, path_exists
from basketscore.operators.results import result_text, typed_results, with_consecutive_ids

RESULT_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in ("customer_id", "purchase_date", "total_price", "recency_score", "frequency_score", "monetary_score", "RFM_score")
    ]
)

#: Column types of a result table created through JDBC.
JDBC_COLUMN_TYPES = ", ".join(
    f"{c} VARCHAR(255)"
    for c in ("customer_id", "purchase_date", "total_price", "recency_score", "frequency_score", "monetary_score", "RFM_score")
)


@dataclass
class ResultTable:
    """Where scored rows are appended: a Parquet ``path`` or a JDBC ``url`` + ``table``."""

    path: str | None = None
    url: str | None = None
    table: str = "rfm_table"
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000
    num_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows as text; an absent folder reads as empty.

        A JDBC table is read in ``num_partitions`` ranges of its id column when that is
        set, so several tasks share the read.
        """
        if self.url is not None:
            if not self.num_partitions:
                return spark.read.jdbc(self.url, self.table, properties=self.properties)
            bounds = spark.read.jdbc(
                self.url,
                f"(SELECT MIN(transaction_id) AS lo, MAX(transaction_id) AS hi FROM {self.table}) bounds",
                properties=self.properties,
            ).first()
            lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
            return spark.read.jdbc(
                self.url,
                self.table,
                column="transaction_id",
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=self.num_partitions,
                properties=self.properties,
            )
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], RESULT_SCHEMA)
        paths = [self.path]
        if matching_paths(spark, self._batch_dir("*")):
            paths = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{self._batch_dir('*')}/_SUCCESS")]
        if not paths:
            return spark.createDataFrame([], RESULT_SCHEMA)
        return spark.read.parquet(*paths).select(*RESULT_SCHEMA.fieldNames())

    def read_typed(self, spark: SparkSession) -> DataFrame:
        return typed_results(self.read(spark))

    def _batch_dir(self, key: str) -> str:
        return f"{self.path.rstrip('/')}/batch={key}"

    def _slot(self, spark: SparkSession, key: str) -> tuple[str, bool]:
        """The name that batch ``key`` is stored under, or will be, and whether it is stored.

        A folder that an interrupted append left is passed over; its rows are never read.
        """
        name, attempt = key, 0
        while path_exists(spark, self._batch_dir(name)):
            if path_exists(spark, f"{self._batch_dir(name)}/_SUCCESS"):
                return name, True
            attempt += 1
            name = f"{key}~{attempt}"
        return name, False

    def _write(self, rows: DataFrame, key: str) -> None:
        if self.url is not None:
            props = dict(self.properties)
            props["batchsize"] = str(self.batch_size)
            props["createTableColumnTypes"] = JDBC_COLUMN_TYPES
            if self.num_partitions:
                props["numPartitions"] = str(self.num_partitions)
            rows.write.jdbc(self.url, self.table, mode="append", properties=props)
        else:
            rows.write.mode("append").parquet(self._batch_dir(key))

    def import_rows(self, stored: DataFrame, key: str = "imported") -> None:
        """Store rows that already have ids and text columns (for example an existing
        result table) as they are."""
        self._write(stored.select(*RESULT_SCHEMA.fieldNames()), key)

    def _largest_id(self, spark: SparkSession) -> int:
        """The largest stored id; a folder is read in this one column only."""
        if self.url is None:
            return self.read(spark).agg(F.max("transaction_id")).first()[0] or 0
        # Appending no rows creates an absent table; the database then finds the maximum.
        self._write(spark.createDataFrame([], RESULT_SCHEMA), "")
        query = f"(SELECT MAX(transaction_id) AS top FROM {self.table}) largest"
        return int(spark.read.jdbc(self.url, query, properties=self.properties).first()[0] or 0)

    def append(self, scored: DataFrame, batch_key: str | None = None) -> DataFrame:
        """Append ``scored`` customers (the RFM result, optionally with the exact
        ``total``) and return the appended rows as stored text.

        The table is created on first append. New ids start after the largest stored
        id, which is read once before writing so the returned rows are stable. In the
        Parquet store each append is one ``batch=<key>`` folder committed by one job:
        appending a ``batch_key`` whose folder was committed already writes nothing and
        returns the stored rows, so a replayed micro-batch is stored once.
        """
        spark = scored.sparkSession
        key = batch_key or uuid.uuid4().hex
        if self.url is None:
            key, done = self._slot(spark, key)
            if done:
                return spark.read.parquet(self._batch_dir(key)).select(*RESULT_SCHEMA.fieldNames())
        after = self._largest_id(spark)
        rows = with_consecutive_ids(result_text(scored), ["customer_id"], int(after))
        self._write(rows, key)
        if self.url is not None:
            return rows
        return spark.read.parquet(self._batch_dir(key)).select(*RESULT_SCHEMA.fieldNames())
