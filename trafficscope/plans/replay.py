"""Replaying the live detector over past data."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.operators.model_history import ModelHistory, score_in_force, versions_per_pass
from trafficscope.operators.records import valid_records
from trafficscope.operators.thresholds import classify, load_thresholds
from trafficscope.operators.vectors import parse_vectors
from trafficscope.plans.scoring import traffic_messages
from trafficscope.plans.training import training_lines
from trafficscope.schema import DEFAULT_DIM, DEFAULT_K
from trafficscope.session import new_run_dir
from trafficscope.sinks.model_store import ModelStore
from trafficscope.sources.models import model_version, read_model_centers
from trafficscope.sources.tables import read_table
from trafficscope.sources.traffic import MESSAGE_KEY
from trafficscope.streaming.training import train_and_store

BEGINNING = np.iinfo(np.int64).min


def train_through_files(spark: SparkSession, data_dir: str, store: ModelStore, start: DataFrame, decay: float) -> list[int]:
    """Publish one model version with its statistics per training file; when each file arrived, in microseconds.

    Versions are numbered from 1 in order of arrival; ``start`` becomes version 0.  Files
    without a valid vector are passed over.
    """
    vectors = parse_vectors(training_lines(spark, data_dir), "line").where("error IS NULL").select(
        F.unix_micros("arrived_at").alias("arrived"), "file_name", "features")
    files = vectors.groupBy("file_name").agg(F.min("arrived").alias("arrived"), F.count(F.lit(1)).alias("n")).orderBy(
        "arrived", "file_name").collect()
    store.write(start, 0)
    if files:
        numbers = spark.createDataFrame([(f.file_name, i) for i, f in enumerate(files)], "file_name string, step int")
        by_step = vectors.join(F.broadcast(numbers), "file_name").select("step", "features")
        train_and_store(store, 0, by_step, [f.n for f in files], decay, store.dim, with_stats=True)
    return [f.arrived for f in files]


def stored_history(store: ModelStore, arrived: list[int], first: int, last: int, multiplier: float) -> ModelHistory:
    """Versions ``first`` to ``last`` of the store, each with its own thresholds."""
    wanted = F.col("version").between(first, last)
    centers = np.full((last - first + 1, store.k, store.dim), np.nan)
    for r in store.all_versions().withColumnRenamed("model_version", "version").where(wanted).collect():
        centers[r.version - first, r.cluster] = r.center
    thresholds = np.full(centers.shape[:2], np.nan)
    known = load_thresholds(store.stats_lines(), multiplier, store.k).withColumnRenamed("stats_version", "version")
    for r in known.where(wanted).collect():
        thresholds[r.version - first, r.cluster] = r.threshold
    return ModelHistory(first, np.array([BEGINNING, *arrived][first:last + 1], dtype=np.int64), centers, thresholds)


def replay_live_detector(spark: SparkSession, data_dir: str, multiplier: float = 0.0, decay: float = 0.0,
                         start_version: int = 0, store_path: str | None = None) -> DataFrame:
    """Score every message as the live system would have when it arrived.

    The model learns from each training file in order of arrival and gets new thresholds
    from the same file.  A message is judged by the version in force when the broker
    received it, or at its create time if that is unknown, so later files change no
    earlier verdict.  All versions share one pass over the traffic as long as they fit
    into the memory of a task; more of them are taken in several passes.
    """
    store = ModelStore(spark, store_path or new_run_dir(spark, "replayed-models"), DEFAULT_K, DEFAULT_DIM)
    start = model_version(read_model_centers(spark, data_dir), start_version)
    arrived = train_through_files(spark, data_dir, store, start, decay)
    arrivals = read_table(spark, data_dir, "traffic_arrivals").groupBy(*MESSAGE_KEY).agg(F.min("arrived_at").alias("arrived_at"))
    messages = traffic_messages(spark, data_dir, extra=("timestamp",)).hint("merge").join(arrivals, MESSAGE_KEY, "left")
    records = valid_records(messages, "value", with_fields=()).select(
        *MESSAGE_KEY, F.unix_micros(F.coalesce("arrived_at", "timestamp")).alias("at"), "features")
    width = versions_per_pass(store.k, store.dim)
    scored = []
    for first in range(0, len(arrived) + 1, width):
        last = min(first + width - 1, len(arrived))
        in_time = records if first == 0 else records.where(F.col("at") >= arrived[first - 1])
        if last < len(arrived):
            in_time = in_time.where(F.col("at") < arrived[last])
        scored.append(score_in_force(in_time, stored_history(store, arrived, first, last, multiplier)))
    return classify(reduce(DataFrame.unionByName, scored)).select(
        *MESSAGE_KEY, F.col("version").alias("files_applied"), "distance", "threshold", "verdict")
