"""The transaction log: a topic of keyed records.

Records have the columns a Kafka source delivers: ``key`` and ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``. The log is read
from Kafka when a broker is given, or from a folder of Parquet files with the same
columns (a file-backed topic, used offline and in tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DEFAULT_TOPIC = "shop.transactions"


def read_log(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Batch read of a file-backed topic (Parquet files with the log columns).

    Like the ``minPartitions`` option of a Kafka source, ``min_partitions`` (default: the
    session's default parallelism) spreads a log stored in fewer splits over that many
    tasks, since parsing JSON is the costly step. A log that already yields enough
    splits is read as it is, without a shuffle.
    """
    records = spark.read.schema(LOG_SCHEMA).parquet(path)
    try:
        wanted = min_partitions or spark.sparkContext.defaultParallelism
        splits = records.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) read the log as it is
        return records
    if splits < wanted:
        records = records.repartition(wanted)
    return records


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> dict[str, str]:
    """Reader options for a Kafka topic, read from ``starting_offsets``.

    ``minPartitions`` may be given in ``extra`` to split a topic with few partitions
    over more tasks.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, **extra: str) -> DataFrame:
    """Bounded batch read of every retained record of a Kafka topic, earliest to latest."""
    opts = kafka_options(bootstrap_servers, topic, **extra)
    opts.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**opts).load()


def read_log_stream(spark: SparkSession, path: str | None = None, *, bootstrap_servers: str | None = None,
                    topic: str = DEFAULT_TOPIC, **extra: str):
    """Streaming read of the log from its earliest offset.

    With ``bootstrap_servers`` the source is Kafka; otherwise it is the file-backed topic
    at ``path``. No per-trigger limit is set by default: splitting the available records
    over several batches would change the cut points of each batch.
    """
    if bootstrap_servers is not None:
        return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **extra)).load()
    reader = spark.readStream.schema(LOG_SCHEMA)
    for k, v in extra.items():
        reader = reader.option(k, str(v))
    from basketscore.catalog import is_directory

    if not is_directory(spark, path):
        # A stream source watches a folder; a log kept as one file is read through
        # its folder with a filter on the file name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, with the record's position and time."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def encode_records(rows: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Keyed records from flat transaction rows: the id as text becomes the key and the
    other fields, NULLs kept, become a JSON object value."""
    rest = [c for c in rows.columns if c != id_col]
    return rows.select(
        F.col(id_col).cast("string").alias("key"),
        F.to_json(F.struct(*rest), {"ignoreNullFields": "false"}).alias("value"),
    )
