"""Cold-storage copies of verdicts and bounded text chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.operators.routing import archive_line

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "verdict", "protocol_type", "service"]


def archive_rows(scored: DataFrame) -> DataFrame:
    """The archived form of verdict rows, with the tuple text ``(verdict,(tag1,tag2))`` and, if known, their time."""
    time = [c for c in scored.columns if c == "timestamp"]
    return scored.select(*ARCHIVE_COLUMNS, archive_line().alias("line"), *time)


def archive_results(scored: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Write one non-empty batch to ``path/batch_id=N``; an empty batch writes nothing.

    A replayed batch id overwrites its own folder, so retries never duplicate
    rows.  ``fmt="text"`` keeps only the tuple lines.  Returns whether a folder
    was written.
    """
    rows = archive_rows(scored)
    if rows.isEmpty():
        return False
    target = f"{path.rstrip('/')}/batch_id={int(batch_id)}"
    if fmt == "text":
        rows.select("line").write.mode("overwrite").text(target)
    elif fmt == "parquet":
        rows.write.mode("overwrite").parquet(target)
    else:
        raise ValueError(f"unknown archive format {fmt!r}")
    return True


def read_archive(spark, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").alias("line"), "batch_id")
    return spark.read.parquet(path)


def write_chunks(lines: DataFrame, path: str, max_records: int = 20_000_000, col: str = "line") -> None:
    """Write every line as text files of at most ``max_records`` lines each.

    Spark rolls a new file whenever a task reaches the limit, and the last,
    partial file of each task is written too.  The text writer makes a file
    even when its first task has no rows; rebalancing leaves no such task.
    Nothing is written for an empty input, which is evaluated twice: pass
    stored rows.
    """
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    out = lines.select(F.col(col).alias("value"))
    if out.isEmpty():
        return
    (out.hint("rebalance").write.mode("overwrite")
     .option("maxRecordsPerFile", str(int(max_records))).text(path))
