"""Jobs over the stored per-cluster distance statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.operators import thresholds as thr
from trafficscope.sources.tables import read_table

STATS_TABLE = "cluster_stats"

log = logging.getLogger(__name__)


def parse_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank statistics line of every version, typed, with ``error`` for bad lines."""
    return thr.parse_cluster_stats(read_table(spark, data_dir, STATS_TABLE))


def load_thresholds(spark: SparkSession, data_dir: str, multiplier: float = 0.0) -> DataFrame:
    """Thresholds of every accepted statistics version; rejected versions are logged and give no rows."""
    for rejected in rejected_stats_versions(spark, data_dir).orderBy("stats_version").collect():
        log.warning("statistics version %d is rejected: %s", rejected["stats_version"], rejected["reason"])
    return thr.load_thresholds(read_table(spark, data_dir, STATS_TABLE), multiplier)


def rejected_stats_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected statistics version with the reason."""
    return thr.rejected_stats_versions(read_table(spark, data_dir, STATS_TABLE))


def compute_thresholds(spark: SparkSession, data_dir: str, version: int = 3, multiplier: float = 0.0) -> DataFrame:
    """``mean + multiplier x stddev`` per listed cluster of one version; a rejected version raises."""
    stats = thr.version_stats(read_table(spark, data_dir, STATS_TABLE), version, strict=True)
    return thr.compute_thresholds(stats, multiplier).select(F.col("cluster"), "threshold")
