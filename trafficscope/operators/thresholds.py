"""Per-cluster distance statistics, thresholds and verdicts.

Statistics are headerless ``cluster,mean_distance,stddev_distance`` lines, one
set per statistics version (the model version they describe).  A threshold is
``mean + multiplier * stddev``; a record is anomalous only when its cluster has
a threshold and its distance is strictly greater.  The threshold table has at
most one row per cluster, so it joins to the records as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.functions.numeric import DECIMAL_TEXT, is_finite, is_whole, strip_white
from trafficscope.schema import DEFAULT_K

STATS_KEY = ["stats_version", "line_no"]


def parse_cluster_stats(stats_lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Typed statistics, one row per non-blank line, with ``error`` for bad lines.

    A line is valid when it splits at commas into exactly three finite numbers
    (plain or exponent notation), the first a whole number from 0 to k-1.
    Repeated cluster ids are kept here; :func:`stats_version_problems` flags them.
    """
    lines = (stats_lines.dropDuplicates(STATS_KEY)
             .withColumn("__t", strip_white(F.col("line")))
             .filter(F.col("__t") != ""))
    parts = F.transform(F.split(F.col("__t"), ",", -1), strip_white)
    staged = lines.withColumn("__p", parts)
    p = F.col("__p")
    nums = [F.get(p, i).try_cast("double") for i in range(3)]
    text_ok = F.forall(p, lambda x: x.rlike(rf"^{DECIMAL_TEXT}\z"))
    ok = ((F.size(p) == 3) & text_ok & is_finite(nums[0]) & is_finite(nums[1])
          & is_finite(nums[2]) & is_whole(nums[0]) & nums[0].between(0, k - 1))
    staged = staged.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    v = F.col("__ok")
    return staged.select(
        F.col("stats_version").cast("bigint").alias("stats_version"),
        F.col("line_no").cast("int").alias("line_no"),
        F.when(v, nums[0].cast("int")).alias("cluster"),
        F.when(v, nums[1]).alias("mean_distance"),
        F.when(v, nums[2]).alias("stddev_distance"),
        F.when(~v, F.lit("invalid")).alias("error"),
    )


def stats_version_problems(parsed: DataFrame) -> DataFrame:
    """``stats_version, reason`` for every version that must be rejected whole."""
    per_cluster = (parsed.filter(F.col("error").isNull())
                   .groupBy("stats_version", "cluster").count()
                   .groupBy("stats_version")
                   .agg(F.max("count").alias("max_repeat")))
    per_version = (parsed.groupBy("stats_version")
                   .agg(F.sum(F.col("error").isNotNull().cast("int")).alias("n_invalid"),
                        F.min(F.when(F.col("error").isNotNull(), F.col("line_no")))
                        .alias("first_invalid")))
    both = per_version.join(per_cluster, "stats_version", "left")
    reason = (F.when(F.col("n_invalid") > 0,
                     F.concat(F.lit("invalid line "), F.col("first_invalid").cast("string")))
              .when(F.coalesce(F.col("max_repeat"), F.lit(0)) > 1, F.lit("repeated cluster id")))
    return (both.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("stats_version", "reason"))


def thresholds_from_stats(stats: DataFrame, multiplier: float = 0.0) -> Column:
    return F.col("mean_distance") + F.lit(float(multiplier)) * F.col("stddev_distance")


def load_thresholds(stats_lines: DataFrame, multiplier: float = 0.0, k: int = DEFAULT_K) -> DataFrame:
    """Thresholds of every accepted statistics version.

    Blank lines are ignored; a version with an invalid line or a repeated
    cluster id yields no rows at all (see :func:`rejected_stats_versions`).
    """
    parsed = parse_cluster_stats(stats_lines, k)
    bad = stats_version_problems(parsed).select("stats_version")
    good = parsed.filter(F.col("error").isNull()).join(bad, "stats_version", "left_anti")
    return good.select(
        "stats_version", "cluster", "mean_distance", "stddev_distance",
        thresholds_from_stats(good, multiplier).alias("threshold"),
    )


def rejected_stats_versions(stats_lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Report of rejected statistics versions with their reason."""
    return stats_version_problems(parse_cluster_stats(stats_lines, k))


def version_stats(stats_lines: DataFrame, version: int, k: int = DEFAULT_K,
                  strict: bool = True) -> DataFrame:
    """``cluster, mean_distance, stddev_distance`` of one statistics version.

    With ``strict`` a rejected version raises; otherwise it gives no rows,
    which makes every record of that model version normal.
    """
    lines = stats_lines.filter(F.col("stats_version") == version)
    parsed = parse_cluster_stats(lines, k)
    if strict:
        problems = stats_version_problems(parsed).collect()
        if problems:
            raise ValueError(f"statistics version {version} is rejected: {problems[0]['reason']}")
        good = parsed
    else:
        bad = stats_version_problems(parsed).select("stats_version")
        good = parsed.join(bad, "stats_version", "left_anti")
    return (good.filter(F.col("error").isNull())
            .select("cluster", "mean_distance", "stddev_distance"))


def compute_thresholds(stats: DataFrame, multiplier: float = 0.0) -> DataFrame:
    """``cluster, threshold`` = mean + multiplier x stddev for each listed cluster."""
    return stats.select("cluster", thresholds_from_stats(stats, multiplier).alias("threshold"))


def attach_thresholds(scored: DataFrame, thresholds: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Left-join each record to its cluster's threshold; unknown clusters get null.

    ``thresholds`` has at most one row per cluster id (validated when it is
    loaded), so it is broadcast and the records are never shuffled.
    """
    side = thresholds.select(F.col("cluster").alias("__thr_cluster"), "threshold")
    joined = scored.join(F.broadcast(side), F.col(cluster_col) == F.col("__thr_cluster"), "left")
    return joined.drop("__thr_cluster")


def verdict(distance: Column, threshold: Column) -> Column:
    """'anomalous' when a threshold exists and the distance is strictly greater."""
    return (F.when(threshold.isNotNull() & (distance > threshold), F.lit("anomalous"))
            .otherwise(F.lit("normal")))


def classify(df: DataFrame, distance_col: str = "distance", threshold_col: str = "threshold") -> DataFrame:
    """Add ``verdict`` to records that carry a distance and a (nullable) threshold."""
    return df.withColumn("verdict", verdict(F.col(distance_col), F.col(threshold_col)))
