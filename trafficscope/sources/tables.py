"""Reading the stored tables of a deployment.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Callers
select the columns they need right after the read so that Catalyst prunes the
scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a file stream.

    It is written as a pattern, since the file source takes a folder or a
    pattern but no plain path to a file, and a table may be either.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_by(df: DataFrame, key: list[str], num_partitions: int | None = None) -> DataFrame:
    """One row per ``key``: rows equal in the key are copies of one record.

    Hash-partitioned on the full key to a fixed width (default
    ``spark.sql.shuffle.partitions``) instead of letting adaptive execution
    merge the output into a few tasks: the stages after it parse lines and
    run the nearest-centre kernel, which are CPU-bound.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *key).dropDuplicates(key)
