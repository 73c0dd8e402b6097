"""Batch scoring of traffic against a stored model and its statistics.

Plan: scan only the message columns that are needed, drop tombstones, collapse
redelivered copies (one hash shuffle on the message key, which also spreads the
work evenly), parse and validate every line inside whole-stage codegen, run the
vectorised nearest-centre kernel against the model (k rows, size-checked),
broadcast-join the per-cluster thresholds (at most k rows) and derive the
verdict, channel and message.  There is no other shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.operators.nearest import (
    Centers, centers_from_rows, collect_centers, collect_model_rows, distance_to_centroid,
)
from trafficscope.operators.records import parse_records, record_columns, valid_records
from trafficscope.operators.routing import route_messages
from trafficscope.operators.thresholds import (
    attach_thresholds, classify, compute_thresholds, version_stats,
)
from trafficscope.schema import DEFAULT_DIM, DEFAULT_K
from trafficscope.sinks.model_store import ModelStore
from trafficscope.sources.models import latest_complete_model, model_version, read_model_centers
from trafficscope.sources.tables import read_table
from trafficscope.sources.traffic import (
    MESSAGE_KEY, decode_messages, distinct_messages, read_traffic,
)

SCORED_COLUMNS = MESSAGE_KEY + [
    "protocol_type", "service", "cluster", "distance", "threshold", "verdict", "channel", "message",
]


@dataclass(frozen=True)
class ScoringModel:
    """A model version's centres with the per-cluster statistics of that version."""

    version: int
    centers: Centers
    stats: DataFrame  # cluster, mean_distance, stddev_distance

    def thresholds(self, multiplier: float = 0.0) -> DataFrame:
        return compute_thresholds(self.stats, multiplier)


def load_scoring_model(spark: SparkSession, data_dir: str, version: int | None = None,
                       strict_stats: bool = False, k: int = DEFAULT_K,
                       dim: int = DEFAULT_DIM, store_path: str | None = None) -> ScoringModel:
    """Centres of ``version`` (default: newest complete) and its statistics.

    A rejected statistics version gives no thresholds, so every record of that
    model is normal; with ``strict_stats`` it raises instead.  Both come from the
    stored tables or, with ``store_path``, from the model store that fitting,
    training and :func:`~trafficscope.plans.history.build_cluster_stats` write; there
    the default is the newest version that has statistics, and it is an error if none has.
    """
    store = ModelStore(spark, store_path, k, dim) if store_path else None
    if store and version is None and (version := store.latest_published_version()) is None:
        raise ValueError("the model store has no complete version with statistics; see build_cluster_stats")
    models = store.all_versions() if store else read_model_centers(spark, data_dir)
    stats_lines = store.stats_lines() if store else read_table(spark, data_dir, "cluster_stats")
    if version is None:
        rows = collect_model_rows(latest_complete_model(models, None, k, dim), dim, ("model_version",))
        if not rows:
            raise ValueError("no complete model version is stored")
        v = int(rows[0]["model_version"])
        centers = centers_from_rows(rows, dim)
    else:
        v = int(version)
        centers = collect_centers(model_version(models, v), dim)
    if centers.k == 0:
        raise ValueError(f"model version {v} has no centres")
    stats = version_stats(stats_lines, v, k, strict=strict_stats)
    return ScoringModel(version=v, centers=centers, stats=materialize_small(stats, k))


def materialize_small(df: DataFrame, limit: int) -> DataFrame:
    """Evaluate a table of at most ``limit`` rows once and keep it as a local relation.

    Per-cluster statistics have at most one row per cluster; holding them as
    local rows lets every scoring plan broadcast them without re-running
    their validation.  As an Arrow table they need no Python process to be read.
    """
    rows = df.limit(limit + 1).toArrow()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows")
    return df.sparkSession.createDataFrame(rows, df.schema)


def traffic_messages(spark: SparkSession, data_dir: str, topics=None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-tombstone messages with the columns scoring needs."""
    raw = (read_traffic(spark, data_dir, topics)
           .select(*MESSAGE_KEY, "value", *extra)
           .filter(F.col("value").isNotNull()))
    return distinct_messages(raw)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parsed record fields, label and error for messages with a BINARY or STRING value."""
    return parse_records(messages, "value", keep_text=False)


def score_records(records: DataFrame, centers: Centers, thresholds: DataFrame,
                  features: str = "features") -> DataFrame:
    """Nearest cluster, distance, threshold and verdict for rows with a feature vector."""
    scored = distance_to_centroid(records, centers, features)
    return classify(attach_thresholds(scored, thresholds))


def score_valid_lines(lines: DataFrame, model: ScoringModel, multiplier: float = 0.0,
                      text_col: str = "value", with_label: bool = False) -> DataFrame:
    """Score the valid lines of ``text_col``; invalid lines are dropped, other columns kept."""
    valid = valid_records(lines, text_col, with_label=with_label)
    scored = score_records(valid, model.centers, model.thresholds(multiplier))
    return route_messages(scored)


def scored_traffic(spark: SparkSession, data_dir: str, model: ScoringModel,
                   multiplier: float = 0.0, topics=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every valid distinct message scored, with ``extra`` raw columns carried along."""
    messages = traffic_messages(spark, data_dir, topics, extra)
    if "key" in extra:
        messages = messages.withColumn("key", F.col("key").cast("string"))
    return score_valid_lines(messages, model, multiplier)


def score_traffic_batch(spark: SparkSession, data_dir: str, model_version: int | None = None,
                        multiplier: float = 0.0, topics=None, store_path: str | None = None) -> DataFrame:
    """Score every valid traffic message against the newest complete model, stored or in ``store_path``.

    One row per valid distinct message: nearest cluster, its distance, the
    cluster's threshold (null without statistics), the verdict, and the
    channel and message it is published as.
    """
    model = load_scoring_model(spark, data_dir, model_version, store_path=store_path)
    return scored_traffic(spark, data_dir, model, multiplier, topics).select(*SCORED_COLUMNS)


def decode_traffic_messages(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Distinct messages with key and value decoded to text; tombstones kept.

    ``streaming.jobs.decode_traffic_stream`` gives the same rows from a stream.
    """
    raw = read_traffic(spark, data_dir, topics).select(
        *MESSAGE_KEY, "key", "value", "timestamp", "timestampType")
    return decode_messages(distinct_messages(raw)).select(
        *MESSAGE_KEY, "key", "value", "timestamp", "timestampType")


def parse_traffic_lines(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Every distinct non-tombstone message split into named fields, with ``error``."""
    return parse_messages(traffic_messages(spark, data_dir, topics)).select(
        *MESSAGE_KEY, *record_columns(), "error")


def extract_feature_vectors(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """The 38-value feature vector of every valid message, tags beside it."""
    valid = valid_records(traffic_messages(spark, data_dir, topics), "value")
    return valid.select(*MESSAGE_KEY, "protocol_type", "service", "features")


def traffic_distances(spark: SparkSession, data_dir: str, model_version: int | None = None,
                      topics=None, strict_stats: bool = False) -> tuple[DataFrame, ScoringModel]:
    model = load_scoring_model(spark, data_dir, model_version, strict_stats=strict_stats)
    features = extract_feature_vectors(spark, data_dir, topics)
    return distance_to_centroid(features, model.centers), model


def assign_nearest_cluster(spark: SparkSession, data_dir: str, model_version: int | None = None,
                           topics=None) -> DataFrame:
    """The nearest centre of every valid message."""
    scored, _ = traffic_distances(spark, data_dir, model_version, topics)
    return scored.select(*MESSAGE_KEY, "cluster")


def distance_to_centroid_query(spark: SparkSession, data_dir: str, model_version: int | None = None,
                               topics=None) -> DataFrame:
    """Nearest cluster and Euclidean distance of every valid message."""
    scored, _ = traffic_distances(spark, data_dir, model_version, topics)
    return scored.select(*MESSAGE_KEY, "cluster", "distance")


def attach_thresholds_query(spark: SparkSession, data_dir: str, model_version: int | None = None,
                            multiplier: float = 0.0) -> DataFrame:
    """Distances with the cluster's threshold, null when the cluster has none."""
    scored, model = traffic_distances(spark, data_dir, model_version, strict_stats=True)
    return attach_thresholds(scored, model.thresholds(multiplier)).select(
        *MESSAGE_KEY, "cluster", "distance", "threshold")


def classify_verdicts(spark: SparkSession, data_dir: str, model_version: int | None = None,
                      multiplier: float = 0.0) -> DataFrame:
    """Strict-threshold verdict of every scored message."""
    scored, model = traffic_distances(spark, data_dir, model_version, strict_stats=True)
    return classify(attach_thresholds(scored, model.thresholds(multiplier))).select(
        *MESSAGE_KEY, "distance", "threshold", "verdict")


def route_channel_messages(spark: SparkSession, data_dir: str, model_version: int | None = None,
                           multiplier: float = 0.0) -> DataFrame:
    """Publication channel and message text of every verdict."""
    return score_traffic_batch(spark, data_dir, model_version, multiplier).select(
        *MESSAGE_KEY, "channel", "message")
