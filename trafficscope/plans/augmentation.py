"""Enlarging the archived records into bigger, reproducible data sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trafficscope.functions.numeric import strip_line_end
from trafficscope.operators.augment import format_records, jitter_counts, jitter_rates, replicate
from trafficscope.operators.records import parse_records
from trafficscope.plans.history import LINE_KEY, history_lines
from trafficscope.schema import COUNT_FIELDS, RATE_FIELDS
from trafficscope.session import new_run_dir
from trafficscope.sinks.archive import write_chunks

log = logging.getLogger(__name__)

COPY_KEY = LINE_KEY + ["copy"]
DEFAULT_MAX_RECORDS = 20_000_000


def valid_history_lines(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Parsed valid archived records with their line (trailing white space removed).

    With ``observation``, the number of dropped (malformed) lines is counted
    as the rows stream past, in the same job that consumes them.
    """
    lines = history_lines(spark, data_dir).withColumn("line", strip_line_end(F.col("line")))
    parsed = parse_records(lines, "line", keep_text=True)
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.when(F.col("error").isNotNull(), 1)).alias("dropped"))
    return parsed.filter(F.col("error").isNull()).drop("error")


def replicate_records(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """``factor`` numbered, unchanged copies of every valid archived line."""
    return replicate(valid_history_lines(spark, data_dir), factor).select(*COPY_KEY, "line")


def jittered_copies(spark: SparkSession, data_dir: str, factor: int = 3, seed: int = 42) -> DataFrame:
    copies = replicate(valid_history_lines(spark, data_dir), factor)
    return jitter_rates(jitter_counts(copies, seed), seed)


def jitter_count_fields(spark: SparkSession, data_dir: str, factor: int = 3, seed: int = 42) -> DataFrame:
    """The 19 count fields of every copy after count jitter."""
    copies = replicate(valid_history_lines(spark, data_dir), factor)
    return jitter_counts(copies, seed).select(*COPY_KEY, *COUNT_FIELDS)


def jitter_rate_fields(spark: SparkSession, data_dir: str, factor: int = 3, seed: int = 42) -> DataFrame:
    """The 15 rate fields of every copy after rate jitter, as DECIMAL(3,2)."""
    copies = replicate(valid_history_lines(spark, data_dir), factor)
    return jitter_rates(copies, seed).select(*COPY_KEY, *RATE_FIELDS)


def format_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid archived records written back as canonical lines."""
    records = valid_history_lines(spark, data_dir)
    return format_records(records, "formatted", line_col="line").select(
        *LINE_KEY, F.col("formatted").alias("line"))


def augmented_lines(spark: SparkSession, data_dir: str, factor: int = 3, seed: int = 42,
                    observation: Observation | None = None) -> DataFrame:
    """Every valid line copied ``factor`` times with jitter, formatted as text."""
    copies = replicate(valid_history_lines(spark, data_dir, observation), factor)
    jittered = jitter_rates(jitter_counts(copies, seed), seed)
    return format_records(jittered.drop("line"), "line").select(*COPY_KEY, "line")


def stored_augmented_lines(spark: SparkSession, data_dir: str, factor: int, seed: int) -> DataFrame:
    """The augmented lines, computed once and kept as a table in the session's checkpoint folder."""
    observation = Observation("augmentation")
    path = new_run_dir(spark, "augmented-lines")
    lines = augmented_lines(spark, data_dir, factor, seed, observation)
    lines.write.parquet(path)
    if factor > 0:
        log.info("augmentation dropped %d malformed lines", observation.get.get("dropped", 0))
    return spark.read.schema(lines.schema).parquet(path)


def augment_history(spark: SparkSession, data_dir: str, factor: int = 3, seed: int = 42,
                    output_path: str | None = None, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Enlarge the archive and write the copies as text chunks of bounded size.

    Writes to ``output_path`` (default: a fresh folder under the session's
    checkpoint folder) and logs how many lines were dropped as malformed.
    Returns the augmented lines (the written files hold exactly their
    ``line`` values).
    """
    lines = stored_augmented_lines(spark, data_dir, factor, seed)
    write_chunks(lines, output_path or new_run_dir(spark, "augmented"), max_records)
    return lines


def write_record_chunks(spark: SparkSession, data_dir: str, factor: int = 3, seed: int = 42,
                        max_records: int = DEFAULT_MAX_RECORDS, output_path: str | None = None) -> DataFrame:
    """Write the augmented lines as bounded text files and read them back; none for a factor of 0."""
    path = output_path or new_run_dir(spark, "chunks")
    lines = stored_augmented_lines(spark, data_dir, factor, seed)
    write_chunks(lines, path, max_records)
    if lines.isEmpty():
        return lines.select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))
