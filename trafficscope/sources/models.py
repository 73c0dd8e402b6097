"""Stored model versions: one row per (model_version, cluster).

A version is complete when it holds exactly one row for every cluster
0..k-1, every centre has ``dim`` finite values and every weight is finite and
non-negative.  An interrupted write leaves an incomplete version behind, so
readers always pick the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.functions.vector import all_finite
from trafficscope.schema import DEFAULT_DIM, DEFAULT_K
from trafficscope.sources.tables import read_table

MODEL_TABLE = "model_centers"


def read_model_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_TABLE)


def complete_versions(models: DataFrame, k: int = DEFAULT_K, dim: int = DEFAULT_DIM) -> DataFrame:
    """``model_version`` of every complete version."""
    row_ok = (
        F.col("cluster").isNotNull() & F.col("cluster").between(0, k - 1)
        & F.col("center").isNotNull() & (F.size("center") == dim) & all_finite(F.col("center"))
        & F.col("weight").isNotNull() & ~F.isnan("weight")
        & (F.col("weight") < float("inf")) & (F.col("weight") >= 0)
    )
    return (models.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("cluster").alias("n_clusters"),
                 F.bool_and(row_ok).alias("rows_ok"))
            .filter((F.col("n") == k) & (F.col("n_clusters") == k) & F.col("rows_ok"))
            .select("model_version"))


def latest_complete_version(models: DataFrame, below: int | None = None, k: int = DEFAULT_K,
                            dim: int = DEFAULT_DIM) -> int | None:
    """The highest complete version (optionally below a bound), or None."""
    versions = complete_versions(models, k, dim)
    if below is not None:
        versions = versions.filter(F.col("model_version") < below)
    row = versions.agg(F.max("model_version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def latest_complete_model(models: DataFrame, below: int | None = None, k: int = DEFAULT_K,
                          dim: int = DEFAULT_DIM) -> DataFrame:
    """Rows of the newest complete version, values unchanged."""
    versions = complete_versions(models, k, dim)
    if below is not None:
        versions = versions.filter(F.col("model_version") < below)
    newest = versions.agg(F.max("model_version").alias("model_version"))
    return (models.join(F.broadcast(newest), "model_version")
            .select("model_version", "cluster", "center", "weight"))


def model_version(models: DataFrame, version: int) -> DataFrame:
    """The (cluster, center, weight) rows of one stored version."""
    return (models.filter(F.col("model_version") == version)
            .select("cluster", "center", "weight"))


def resolve_version(models: DataFrame, version: int | None, k: int = DEFAULT_K,
                    dim: int = DEFAULT_DIM) -> int:
    """``version`` itself, or the newest complete one when it is None."""
    if version is not None:
        return int(version)
    found = latest_complete_version(models, None, k, dim)
    if found is None:
        raise ValueError("no complete model version is stored")
    return found
