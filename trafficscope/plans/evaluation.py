"""Training and test sets cut from the archived records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trafficscope.functions.draws import draw_key
from trafficscope.operators.records import valid_records
from trafficscope.plans.history import HISTORY_TABLE, LINE_KEY, history_lines
from trafficscope.schema import LABEL_FIELD, RATE_FIELDS, RECORD_FIELDS
from trafficscope.session import new_run_dir, stored
from trafficscope.sources.tables import table_path

PARTS = ["train", "test"]


def record_digest() -> Column:
    """SHA-256 of a record's 41 fields, numbers by value: the same for ``0``, ``0.00`` and ``-0``.

    No field contains a comma, so different records have different texts.
    """
    return F.sha2(F.concat_ws(",", *[
        (F.col(f) + F.lit(0.0) if f in RATE_FIELDS else F.col(f)).cast("string") for f in RECORD_FIELDS]), 256)


def draw(digest: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the record and the seed alone."""
    head = F.substring(F.sha2(draw_key(seed, digest), 256), 1, 12)
    return F.conv(head, 16, 10).cast("double") / float(1 << 48)


def split_history_for_evaluation(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42,
                                 output_path: str | None = None) -> DataFrame:
    """Split the archive into a training and a test set that have no record in common.

    Lines with the same record and label become one row, named after the first of them.
    All rows of a record go to the same set, whatever their labels, and stay there when
    the archive grows.  Both sets are written as archives of their own, ``train`` and
    ``test`` under ``output_path`` (default: a fresh folder), which every job on archived
    records can read.
    """
    lines = history_lines(spark, data_dir).withColumn("text", F.col("line"))
    records = valid_records(lines, "text", with_fields=tuple(RECORD_FIELDS), with_label=True)
    merged = records.withColumn("digest", record_digest()).groupBy("digest", LABEL_FIELD).agg(
        F.min(F.struct(*LINE_KEY, "line")).alias("first"), F.count(F.lit(1)).alias("n_lines"))
    is_test = draw(F.col("digest"), seed) < test_share
    rows = stored(merged.select("first.*", LABEL_FIELD, "n_lines", F.when(is_test, "test").otherwise("train").alias("part")),
                  "evaluation-rows")
    folder = output_path or new_run_dir(spark, "evaluation")
    for part in PARTS:
        rows.where(F.col("part") == part).select(*LINE_KEY, "line").write.parquet(
            table_path(f"{folder}/{part}", HISTORY_TABLE))
    return rows.select(*LINE_KEY, LABEL_FIELD, "n_lines", "part")
