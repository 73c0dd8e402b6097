"""Merging the small batch folders of the verdict archive into few large files per day.

Merged rows lie under ``rows/merge_id=.../day=...``.  A table beside them, ``merges``,
gets one file per merge: which folder holds each day, and which batches are included.
That file appears in one step and after everything it names, so a merge that breaks
off leaves the archive as it was, and the next one starts afresh in a folder of its own.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.functions.numeric import utc_date
from trafficscope.session import path_exists, stored
from trafficscope.sources.traffic import MESSAGE_KEY

VERDICT_COLUMNS = ["timestamp", "protocol_type", "service", "verdict"]
ROWS = ("topic string, partition int, offset bigint, timestamp timestamp, protocol_type string, service string, "
        "verdict string")
MERGES = "merge bigint, day date, merge_id string, batch string"

# A task sorts what it merges or writes, so this many rows bound its memory, also where files may be larger.
TASK_ROWS = 1_000_000


def _newest_merge(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """Number and content of the last finished merge; 0 and no rows before the first."""
    if not path_exists(spark, f"{path}/merges"):
        return 0, spark.createDataFrame([], MERGES)
    merges = spark.read.schema(MERGES).parquet(f"{path}/merges")
    number = merges.agg(F.max("merge")).first()[0] or 0
    return number, merges.where(F.col("merge") == number)


def _merged_days(spark: SparkSession, path: str, days: list) -> DataFrame:
    folders = [f"{path}/rows/merge_id={d['merge_id']}/day={d['day']}" for d in days]
    if not folders:
        return spark.createDataFrame([], f"{ROWS}, day date")
    rows = spark.read.schema(f"{ROWS}, merge_id string, day date").option("basePath", f"{path}/rows").parquet(*folders)
    return rows.drop("merge_id")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The merged archive with each message's UTC ``day``."""
    _, merge = _newest_merge(spark, path)
    return _merged_days(spark, path, merge.where("day IS NOT NULL").collect())  # one row per day


def merge_batches(spark: SparkSession, archive_path: str, path: str, max_rows: int = 20_000_000,
                  batch_column: str = "batch_id") -> DataFrame:
    """Merge all batch folders not merged before into the archive under ``path``, and name those now safe to remove.

    ``archive_path`` holds one folder ``<batch_column>=<name>`` per finished batch, as
    written by :func:`~trafficscope.sinks.archive.archive_results` from rows with a
    ``timestamp``.  Only days with new batches are rewritten, each message once, in files
    of at most ``max_rows`` rows, or of about :data:`TASK_ROWS` if that is less.  One merge
    may run at a time.  Batch folders stay where they are; the result's column ``batch``
    lists those whose rows are all merged.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    number, merge = _newest_merge(spark, path)
    archive = spark.read.schema(f"{ROWS}, {batch_column} string").parquet(archive_path).withColumnRenamed(batch_column, "batch")
    present = stored(archive.select("batch").distinct(), "archived-batches")
    known = merge.where("batch IS NOT NULL").select("batch")
    new = stored(archive.join(known, "batch", "left_anti").withColumn("day", utc_date(F.col("timestamp"))), "new-verdicts")
    changed = {r["day"] for r in new.select("day").distinct().collect()}
    if not changed:
        return present
    days = merge.where("day IS NOT NULL").collect()
    before = _merged_days(spark, path, [d for d in days if d["day"] in changed])
    rows = new.drop("batch").unionByName(before)
    parts = max(rows.count() // TASK_ROWS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    once = stored(rows.repartition(parts, *MESSAGE_KEY).groupBy(*MESSAGE_KEY).agg(
        F.min(F.struct("day", *VERDICT_COLUMNS)).alias("row")).select(*MESSAGE_KEY, "row.*"), "merged-verdicts")
    # a tenth more files than needed, since a hash does not fill them all alike
    files = {r["day"]: int(r["count"] * 1.1 // min(max_rows, TASK_ROWS)) + 1 for r in once.groupBy("day").count().collect()}
    ends = list(accumulate(files.values()))
    sizes = spark.createDataFrame([(day, n, end - n) for (day, n), end in zip(files.items(), ends)], "day date, files int, first int")
    merge_id = uuid.uuid4().hex
    file = (F.col("first") + F.pmod(F.xxhash64(*MESSAGE_KEY), "files")).cast("int")
    (once.join(F.broadcast(sizes), "day").withColumn("file", file).repartitionById(ends[-1], "file").drop("files", "first", "file")
     .write.option("maxRecordsPerFile", max_rows).partitionBy("day").parquet(f"{path}/rows/merge_id={merge_id}"))
    held = [(d["day"], d["merge_id"]) for d in days if d["day"] not in changed] + [(day, merge_id) for day in files]
    state = spark.createDataFrame(held, "day date, merge_id string").unionByName(present, allowMissingColumns=True)
    (state.select(F.lit(number + 1).cast("long").alias("merge"), "day", "merge_id", "batch")
     .coalesce(1).write.mode("append").parquet(f"{path}/merges"))
    return present
