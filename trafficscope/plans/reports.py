"""Reports over scored traffic: verdict counts, outliers, coverage and comparisons.

Each report scores the traffic once (see :mod:`trafficscope.plans.scoring`) and
then aggregates.  Aggregates are keyed by small domains (channel, producer,
cluster), so partial aggregation collapses each task's rows before the
shuffle however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficscope.operators.distances import distance_quantiles, distance_stats
from trafficscope.operators.kmeans import cluster_sums
from trafficscope.operators.nearest import assign_clusters, distance_to_centroid
from trafficscope.operators.routing import filter_subscription as select_tags, route_messages
from trafficscope.operators.thresholds import attach_thresholds, verdict
from trafficscope.plans.history import EVALUATED_MULTIPLIERS, attach_stats, history_distances
from trafficscope.plans.scoring import (
    SCORED_COLUMNS, extract_feature_vectors, load_scoring_model, score_records, score_traffic_batch, scored_traffic,
    traffic_distances,
)
from trafficscope.schema import DEFAULT_K
from trafficscope.session import stored
from trafficscope.sources.traffic import MESSAGE_KEY

def _is_anomalous():
    return F.col("verdict") == "anomalous"


def _n_anomalous():
    return F.sum(_is_anomalous().cast("bigint"))


def anomaly_counts_by_channel(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                              multiplier: float = 0.0) -> DataFrame:
    """Normal and anomalous verdicts per (protocol_type, service)."""
    scored = score_traffic_batch(spark, data_dir, model_version, multiplier)
    out = scored.groupBy("protocol_type", "service").agg(
        F.sum((~_is_anomalous()).cast("bigint")).alias("n_normal"), _n_anomalous().alias("n_anomalous"))
    return out.withColumn("anomaly_share", F.col("n_anomalous") / (F.col("n_normal") + F.col("n_anomalous")))


def anomaly_rate_per_producer(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                              multiplier: float = 0.0) -> DataFrame:
    """Scored and anomalous messages per producer tap (the message key as text)."""
    model = load_scoring_model(spark, data_dir, model_version)
    scored = scored_traffic(spark, data_dir, model, multiplier, extra=("key",))
    out = scored.groupBy(F.col("key").alias("producer")).agg(
        F.count(F.lit(1)).alias("n_scored"), _n_anomalous().alias("n_anomalous"))
    return out.withColumn("anomaly_share", F.col("n_anomalous") / F.col("n_scored"))


def anomalies_per_cluster(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                          multiplier: float = 0.0) -> DataFrame:
    """Traffic, anomalies, largest distance and threshold of each occupied cluster."""
    scored = score_traffic_batch(spark, data_dir, model_version, multiplier)
    return scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), _n_anomalous().alias("n_anomalous"),
        F.max("distance").alias("max_distance"), F.max("threshold").alias("threshold"))


def top_outlier_connections(spark: SparkSession, data_dir: str, k: int = 100,
                            model_version: int | None = 3, multiplier: float = 0.0) -> DataFrame:
    """The k messages farthest from their nearest centre, ranked.

    ``orderBy().limit()`` plans a per-task top-k and a k-row merge, so no
    full sort happens; the rank window then runs over those k rows only.
    """
    order = [F.desc("distance"), F.asc("topic"), F.asc("partition"), F.asc("offset")]
    top = score_traffic_batch(spark, data_dir, model_version, multiplier).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(*MESSAGE_KEY, "rank", "channel", "cluster", "distance", "verdict")


def top_anomalous_services(spark: SparkSession, data_dir: str, n: int = 10,
                           model_version: int | None = 3, multiplier: float = 0.0) -> DataFrame:
    """The n services with the most anomalous verdicts (ties by service name)."""
    counts = (score_traffic_batch(spark, data_dir, model_version, multiplier).filter(_is_anomalous())
              .groupBy("service").agg(F.count(F.lit(1)).alias("n_anomalous")))
    order = [F.desc("n_anomalous"), F.asc("service")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "service", "n_anomalous")


def threshold_sensitivity(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                          multipliers: list[float] | None = None) -> DataFrame:
    """Scored, anomalous and threshold-less counts for several multipliers, in one pass."""
    ms = multipliers or EVALUATED_MULTIPLIERS
    model = load_scoring_model(spark, data_dir, model_version)
    scored, _ = traffic_distances(spark, data_dir, model.version)
    with_stats = attach_stats(scored, model)
    aggs = [F.count(F.lit(1)).alias("n_scored"),
            F.sum(F.col("mean_distance").isNull().cast("bigint")).alias("n_no_threshold")]
    for j, m in enumerate(ms):
        thr = F.col("mean_distance") + F.lit(float(m)) * F.col("stddev_distance")
        aggs.append(F.sum(F.coalesce(thr.isNotNull() & (F.col("distance") > thr), F.lit(False))
                          .cast("bigint")).alias(f"a{j}"))
    wide = with_stats.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(m)).alias("multiplier"), F.col(f"a{j}").alias("n_anomalous"))
        for j, m in enumerate(ms)]))
    return wide.select("n_scored", "n_no_threshold", rows.alias("r")).select(
        "r.multiplier", F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        F.coalesce("r.n_anomalous", F.lit(0)).alias("n_anomalous"),
        F.coalesce("n_no_threshold", F.lit(0)).alias("n_no_threshold"))


def heavy_hitter_anomalous_channels(spark: SparkSession, data_dir: str, s: float = 0.01,
                                    model_version: int | None = 3, multiplier: float = 0.0) -> DataFrame:
    """Channels carrying at least a share ``s`` of all anomalous verdicts.

    Counts are exact (error 0, within any error bound): a partial-then-final
    aggregate per channel, compared with the total through a scalar subquery.
    The counts are stored first, so that the traffic is scored once for both.
    """
    anomalous = score_traffic_batch(spark, data_dir, model_version, multiplier).filter(_is_anomalous())
    counts = stored(anomalous.groupBy("channel").agg(F.count(F.lit(1)).alias("n_estimate")), "channel-counts")
    total = counts.select(F.sum("n_estimate")).scalar()
    return counts.filter(F.col("n_estimate") >= F.lit(float(s)) * total)


def cluster_occupancy(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                      k: int = DEFAULT_K) -> DataFrame:
    """Valid messages per cluster 0..k-1 (zero for empty clusters) and their share.

    The counts are stored first, so that the traffic is assigned once for them and their total.
    """
    assigned = assign_nearest(spark, data_dir, model_version)
    counts = stored(assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")), "cluster-counts")
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    out = clusters.join(counts, "cluster", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    total = counts.select(F.sum("n")).scalar()
    return out.select("cluster", "n", (F.col("n") / total).alias("share"))


def assign_nearest(spark: SparkSession, data_dir: str, model_version: int | None = 3) -> DataFrame:
    model = load_scoring_model(spark, data_dir, model_version)
    return assign_clusters(extract_feature_vectors(spark, data_dir), model.centers, "features",
                           "cluster", None)


def stats_coverage_report(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                          k: int = DEFAULT_K) -> DataFrame:
    """Whether each cluster has statistics, and how much traffic it receives."""
    model = load_scoring_model(spark, data_dir, model_version, strict_stats=True)
    assigned = assign_clusters(extract_feature_vectors(spark, data_dir), model.centers, "features",
                               "cluster", None)
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    listed = model.stats.select("cluster", F.lit(True).alias("has_threshold"))
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return (clusters.join(listed, "cluster", "left").join(counts, "cluster", "left")
            .select("cluster", F.coalesce("has_threshold", F.lit(False)).alias("has_threshold"),
                    F.coalesce("n", F.lit(0)).alias("n")))


def distance_stats_per_cluster(spark: SparkSession, data_dir: str, model_version: int | None = 3) -> DataFrame:
    """Count, mean and population deviation of traffic distance per cluster."""
    scored, _ = traffic_distances(spark, data_dir, model_version)
    return distance_stats(scored)


def approx_distance_quantiles_per_cluster(spark: SparkSession, data_dir: str,
                                          model_version: int | None = 3) -> DataFrame:
    """Approximate median, 90th and 99th percentile of traffic distance per cluster."""
    scored, _ = traffic_distances(spark, data_dir, model_version)
    return distance_quantiles(scored)


def cluster_feature_sums(spark: SparkSession, data_dir: str, model_version: int | None = 3) -> DataFrame:
    """Records and element-wise feature sums per occupied cluster."""
    return cluster_sums(assign_nearest(spark, data_dir, model_version))


def percentile_threshold_counts(spark: SparkSession, data_dir: str, model_version: int = 3,
                                q: float = 0.99) -> DataFrame:
    """Traffic anomalies per protocol with thresholds at each cluster's archived 99th percentile."""
    hist = history_distances(spark, data_dir, model_version)
    thresholds = distance_quantiles(hist, (q,)).select("cluster", F.col(f"p{round(q * 100):g}").alias("threshold"))
    scored, _ = traffic_distances(spark, data_dir, model_version)
    judged = attach_thresholds(scored.select("protocol_type", "cluster", "distance"), thresholds)
    judged = judged.withColumn("verdict", verdict(F.col("distance"), F.col("threshold")))
    return judged.groupBy("protocol_type").agg(F.count(F.lit(1)).alias("n_scored"),
                                               _n_anomalous().alias("n_anomalous"))


def verdict_changes_between_versions(spark: SparkSession, data_dir: str, version_a: int = 1,
                                     version_b: int = 3, multiplier: float = 0.0) -> DataFrame:
    """How verdicts would move from model version A to version B, in one pass.

    Both models score the same rows in one projection; no join is needed.
    """
    model_a = load_scoring_model(spark, data_dir, version_a, strict_stats=True)
    model_b = load_scoring_model(spark, data_dir, version_b, strict_stats=True)
    features = extract_feature_vectors(spark, data_dir)
    both = assign_clusters(features, model_a.centers, "features", "cluster_a", "distance_a")
    both = assign_clusters(both, model_b.centers, "features", "cluster_b", "distance_b")

    def judge(df, model, suffix):
        thr = model.thresholds(multiplier).select(F.col("cluster").alias(f"cluster_{suffix}"),
                                                  F.col("threshold").alias(f"threshold_{suffix}"))
        df = df.join(F.broadcast(thr), f"cluster_{suffix}", "left")
        return df.withColumn(f"verdict_{suffix}",
                             verdict(F.col(f"distance_{suffix}"), F.col(f"threshold_{suffix}")))

    judged = judge(judge(both, model_a, "a"), model_b, "b")
    return judged.groupBy("verdict_a", "verdict_b").agg(F.count(F.lit(1)).alias("n"))


def filter_subscription(spark: SparkSession, data_dir: str, protocol_type: str | None = "udp",
                        service: str | None = None, model_version: int | None = None,
                        multiplier: float = 0.0) -> DataFrame:
    """Scored rows a subscriber asked for by exact tags; ``None`` is a wildcard.

    Only the messages with these tags are scored.
    """
    model = load_scoring_model(spark, data_dir, model_version)
    wanted = select_tags(extract_feature_vectors(spark, data_dir), protocol_type, service)
    return route_messages(score_records(wanted, model.centers, model.thresholds(multiplier))).select(
        *MESSAGE_KEY, "protocol_type", "service", "verdict", "channel")


def scored_columns() -> list[str]:
    return list(SCORED_COLUMNS)


def distances_with_model(spark: SparkSession, data_dir: str, model_version: int | None = 3):
    model = load_scoring_model(spark, data_dir, model_version)
    return distance_to_centroid(extract_feature_vectors(spark, data_dir), model.centers), model
