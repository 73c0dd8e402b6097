"""Learn thresholds on one part of a record set and score the other part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.operators.distances import distance_stats
from trafficscope.operators.nearest import collect_centers, distance_to_centroid
from trafficscope.operators.thresholds import attach_thresholds, classify, compute_thresholds


def holdout_verdict_counts(records: DataFrame, centers: DataFrame, learn: F.Column, dim: int,
                           multiplier: float = 2.0, group: str = "protocol_type") -> DataFrame:
    """Verdict counts per ``group`` for records outside the learning part.

    Every record is assigned to its nearest of the given centres; the
    thresholds (mean + multiplier x population deviation per cluster) come
    from the records where ``learn`` holds, and the others are classified
    with the strict test and counted.
    """
    model = collect_centers(centers, dim)
    scored = distance_to_centroid(records, model).withColumn("__learn", learn)
    thresholds = compute_thresholds(distance_stats(scored.filter(F.col("__learn"))), multiplier)
    judged = classify(attach_thresholds(scored.filter(~F.col("__learn")), thresholds))
    return judged.groupBy(group, "verdict").agg(F.count(F.lit(1)).alias("n"))
