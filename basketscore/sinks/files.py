"""Scores written as files, one folder per run id and batch id.

Every attempt at a batch writes a folder of its own, and readers take the latest complete one.
A retry thus replaces the rows of its batch, also when it has none this time, without
removing a file; other batches and runs are not touched.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketscore.catalog import matching_paths

RUN_COLUMNS = ["run_id", "batch_id"]

#: Characters that Spark writes as ``%XX`` in the name of a partition folder.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{}\[\]^]""")


def write_scores(scores: DataFrame, root: str, run_id: str, batch_id: int) -> None:
    """Write one batch of scores under ``root/run_id=<run>/batch_id=<batch>/attempt=<time>``."""
    run = _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", run_id)
    scores.write.parquet(f"{root.rstrip('/')}/run_id={run}/batch_id={int(batch_id)}/attempt={time.time_ns()}")


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """The latest rows of every batch under ``root``, with ``run_id`` and ``batch_id`` columns."""
    complete = matching_paths(spark, f"{root.rstrip('/')}/run_id=*/batch_id=*/attempt=*/_SUCCESS")
    attempts = [os.path.dirname(path) for path in complete]
    latest = {os.path.dirname(path): path for path in attempts}.values()  # attempts come in order of time
    rest = spark.read.parquet(*latest).drop("attempt", *RUN_COLUMNS).schema
    # Run ids are text: "007" must not be read as a number.
    schema = T.StructType([*rest, T.StructField("run_id", T.StringType()), T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).option("basePath", root).parquet(*latest).select(*RUN_COLUMNS, *rest.names)
