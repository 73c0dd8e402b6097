"""Reports on anomalous traffic for the people who act on it: incidents, explanations, latency, digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trafficscope.plans.scoring import ScoringModel, load_scoring_model, scored_traffic
from trafficscope.schema import FEATURE_FIELDS
from trafficscope.sources.tables import read_table
from trafficscope.sources.traffic import MESSAGE_KEY


def anomalous_traffic(spark: SparkSession, data_dir: str, multiplier: float = 0.0,
                      version: int | None = None) -> tuple[DataFrame, ScoringModel]:
    """Anomalous messages with their create time, and the model that judged them."""
    model = load_scoring_model(spark, data_dir, version)
    scored = scored_traffic(spark, data_dir, model, multiplier, extra=("timestamp",))
    return scored.filter(F.col("verdict") == "anomalous"), model


def incidents(events: DataFrame, gap_seconds: float) -> DataFrame:
    """Group events (``channel, timestamp, distance``) that follow each other within a gap.

    Events of a channel are first combined within time blocks one gap long.  Any two of
    them belong together, so this is a plain aggregate, and even a channel with most of
    the traffic is spread over all tasks.  What is left to put in order is at most one
    row per channel and gap.
    """
    gap = int(round(gap_seconds * 1_000_000))
    at = F.unix_micros("timestamp")
    blocks = events.groupBy("channel", F.floor(at / (gap + 1)).alias("block")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("n_anomalous"), F.max("distance").alias("max_distance"))
    in_order = Window.partitionBy("channel").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = blocks.withColumn("begins", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn(
        "incident", F.sum("begins").over(in_order))
    return numbered.groupBy("channel", "incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_anomalous").alias("n_anomalous"), F.max("max_distance").alias("max_distance")).drop("incident")


def anomaly_incidents(spark: SparkSession, data_dir: str, gap_seconds: float = 300.0,
                      multiplier: float = 0.0) -> DataFrame:
    """One alert per burst: each channel's anomalous messages, joined while at most a gap apart."""
    anomalous, _ = anomalous_traffic(spark, data_dir, multiplier)
    return incidents(anomalous.select("channel", "timestamp", "distance"), gap_seconds)


def largest_differences(features: Column, center: Column, k: int) -> Column:
    """The ``k`` features farthest from the centre, as structs; ties in record order."""
    names = F.array(*map(F.lit, FEATURE_FIELDS))
    each = F.transform(F.arrays_zip(features.alias("x"), center.alias("c")), lambda v, i: F.struct(
        (0.0 - (v["x"] - v["c"]) * (v["x"] - v["c"])).alias("order"), i.alias("position"),
        F.get(names, i).alias("feature"), v["x"].alias("value"), v["c"].alias("center_value")))
    return F.slice(F.array_sort(each), 1, k)


def explain_anomalies(spark: SparkSession, data_dir: str, k: int = 3, multiplier: float = 0.0) -> DataFrame:
    """Why a message was flagged: the features that put it farthest from its cluster's centre.

    The differences are ranked within each row, and only the ``k`` largest become rows.
    """
    anomalous, model = anomalous_traffic(spark, data_dir, multiplier)
    centers = spark.createDataFrame(
        [(int(i), c.tolist()) for i, c in zip(model.centers.ids, model.centers.matrix)], "cluster int, center array<double>")
    top = largest_differences(F.col("features"), F.col("center"), k)
    ranked = anomalous.join(F.broadcast(centers), "cluster").select(
        *MESSAGE_KEY, "distance", F.posexplode(top).alias("position", "top"))
    squared = -F.col("top.order")
    return ranked.select(
        *MESSAGE_KEY, (F.col("position") + 1).alias("rank"), "top.feature", "top.value", "top.center_value",
        F.try_divide(squared, F.col("distance") * F.col("distance")).alias("share"))


def score_traffic_by_window(spark: SparkSession, data_dir: str, width: str = "1 minute",
                            multiplier: float = 0.0) -> DataFrame:
    """Verdicts per window of arrival time, with the delay since creation, for latency dashboards.

    Messages and arrivals both grow with the traffic, so they meet by message key in an
    ordinary shuffle, which the scored messages have already been through.  Messages
    without a recorded arrival share one row without a window.
    """
    model = load_scoring_model(spark, data_dir)
    scored = scored_traffic(spark, data_dir, model, multiplier, extra=("timestamp",)).select(
        *MESSAGE_KEY, "timestamp", "verdict")
    arrivals = read_table(spark, data_dir, "traffic_arrivals").groupBy(*MESSAGE_KEY).agg(
        F.min("arrived_at").alias("arrived_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("timestamp")
    counted = scored.hint("merge").join(arrivals, MESSAGE_KEY, "left").groupBy(
        F.window("arrived_at", width).getField("start").alias("window_start")).agg(
        F.count_if(F.col("verdict") == "normal").alias("n_normal"),
        F.count_if(F.col("verdict") == "anomalous").alias("n_anomalous"),
        (F.avg(delay) / 1e6).alias("mean_delay_seconds"), (F.max(delay) / 1e6).alias("max_delay_seconds"))
    return counted
