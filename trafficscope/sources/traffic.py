"""Traffic messages as a message-queue source delivers them.

The rows have the Kafka source schema: ``key`` and ``value`` as bytes plus
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.  A
message is identified by (topic, partition, offset); a redelivered copy repeats
all three.  The same functions serve the stored feed and a live stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from trafficscope.sources.tables import distinct_by, read_table, table_stream_path

MESSAGE_KEY = ["topic", "partition", "offset"]

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

TRAFFIC_TABLE = "traffic_feed"


def _only_topics(df: DataFrame, topics: Iterable[str] | str | None) -> DataFrame:
    if topics is None:
        return df
    if isinstance(topics, str):
        topics = [t for t in topics.split(",") if t]
    return df.filter(F.col("topic").isin(list(topics)))


def read_traffic(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Batch scan of the stored traffic feed, optionally limited to some topics."""
    return _only_topics(read_table(spark, data_dir, TRAFFIC_TABLE), topics)


def read_traffic_stream(spark: SparkSession, source: str = "parquet", path: str | None = None,
                        topics=None, max_files_per_trigger: int | None = None,
                        **options: str) -> DataFrame:
    """Streaming read of traffic messages.

    ``source="kafka"`` subscribes to ``topics`` (comma-separated or a list) and
    passes ``options`` such as ``kafka.bootstrap.servers`` straight through.
    ``source="parquet"`` follows new files of a folder that holds messages with
    the same schema; ``path`` is that folder and ``pathGlobFilter`` may pick
    the files.
    """
    if source == "kafka":
        topic_list = topics if isinstance(topics, str) else ",".join(topics or [])
        reader = spark.readStream.format("kafka").option("subscribe", topic_list)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return _only_topics(reader.format(source).load(path), topics)


def read_traffic_folder_stream(spark: SparkSession, data_dir: str, topics=None,
                               **options: str) -> DataFrame:
    """Stream the stored traffic feed, one file or a folder of part files, as a file source."""
    return read_traffic_stream(spark, "parquet", table_stream_path(data_dir, TRAFFIC_TABLE), topics, **options)


def decode_messages(df: DataFrame) -> DataFrame:
    """Decode ``key`` and ``value`` from UTF-8 bytes to text; null stays null.

    The value keeps its line ending and every other character.
    """
    return df.withColumns({
        "key": F.col("key").cast("string"),
        "value": F.col("value").cast("string"),
    })


def distinct_messages(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies collapse.

    Copies are identical, so any one of them stands for the message.  This is
    the one shuffle of the scoring plan: hashing on the full message key
    spreads even a hot topic partition or producer evenly across tasks.  The
    partition count is fixed (default ``spark.sql.shuffle.partitions``) rather
    than left to adaptive coalescing, because the stages after it run the
    CPU-bound nearest-centre kernel and need one task per core, not one per
    64 MB of shuffle output.
    """
    return distinct_by(df, MESSAGE_KEY, num_partitions)
