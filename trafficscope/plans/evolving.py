"""Scoring with thresholds that follow the data from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficscope.functions.numeric import utc_date
from trafficscope.operators.nearest import distance_to_centroid
from trafficscope.operators.records import valid_records
from trafficscope.operators.thresholds import classify, thresholds_from_stats
from trafficscope.plans.history import history_distances
from trafficscope.plans.scoring import load_scoring_model, traffic_messages
from trafficscope.session import stored
from trafficscope.sources.traffic import MESSAGE_KEY


def stats_before(daily: DataFrame) -> DataFrame:
    """Distance statistics of everything before each day: ``cluster, day, mean_distance, stddev_distance``.

    ``daily`` has ``cluster, day, n, mean, m2`` (summed squared deviations) per cluster
    and day; a null day comes before all others.  Deviations are merged relative to the
    cluster's first mean, which keeps them exact where distances are large but alike.
    """
    in_order = Window.partitionBy("cluster").orderBy(F.asc_nulls_first("day"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("mean") - F.first("mean").over(in_order)
    merged = daily.withColumn("offset", offset).withColumns({
        "count": F.sum("n").over(earlier),
        "first": F.first("mean").over(in_order),
        "shift": F.sum(F.col("n") * F.col("offset")).over(earlier) / F.sum("n").over(earlier),
        "squares": F.sum(F.col("m2") + F.col("n") * F.col("offset") ** 2).over(earlier),
    })
    variance = F.col("squares") / F.col("count") - F.col("shift") ** 2
    return merged.select("cluster", "day", (F.col("first") + F.col("shift")).alias("mean_distance"),
                         F.sqrt(F.greatest(variance, F.lit(0.0))).alias("stddev_distance"))


def score_with_evolving_thresholds(spark: SparkSession, data_dir: str, multiplier: float = 0.0,
                                   model_version: int | None = None) -> DataFrame:
    """Score each day's traffic with thresholds learnt from the archive and all earlier days.

    A day never influences its own thresholds or those of the days before it, so the
    result for past days stays as it is when traffic is added.  Distances are computed
    once and stored; the statistics are one row per cluster and day.
    """
    model = load_scoring_model(spark, data_dir, model_version)
    traffic = valid_records(traffic_messages(spark, data_dir, extra=("timestamp",)), "value", with_fields=())
    scored = stored(distance_to_centroid(traffic, model.centers).select(
        *MESSAGE_KEY, utc_date(F.col("timestamp")).alias("day"), "cluster", "distance"), "daily-distances")
    archive = history_distances(spark, data_dir, model.version).select(
        F.lit(None).cast("date").alias("day"), "cluster", "distance")
    daily = scored.select("day", "cluster", "distance").unionByName(archive).groupBy("cluster", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean"),
        (F.count(F.lit(1)) * F.var_pop("distance")).alias("m2"))
    stats = stats_before(daily)
    thresholds = stats.select("cluster", "day", thresholds_from_stats(stats, multiplier).alias("threshold"))
    return classify(scored.join(thresholds, ["cluster", "day"], "left")).select(
        *MESSAGE_KEY, "day", "cluster", "distance", "threshold", "verdict")
