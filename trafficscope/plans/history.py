"""Jobs over the archived, mostly labelled, record files.

Every job starts from one row per (file_name, line_no): a line loaded twice
counts once, while the same content on two lines stays two records.  Scoring
uses the same kernel and thresholds as live traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficscope.operators.nearest import assign_clusters, distance_to_centroid
from trafficscope.operators.records import parse_records, record_columns, valid_records
from trafficscope.operators.thresholds import attach_thresholds, classify
from trafficscope.plans.scoring import ScoringModel, load_scoring_model
from trafficscope.schema import FEATURE_FIELDS
from trafficscope.sources.tables import distinct_by, read_table

HISTORY_TABLE = "history_lines"
LINE_KEY = ["file_name", "line_no"]

# Multipliers compared by the evaluation reports.
EVALUATED_MULTIPLIERS = [0.0, 0.5, 1.0, 2.0, 3.0]

NORMAL_LABEL = "normal."


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (file_name, line_no); a line loaded twice is one line."""
    return distinct_by(read_table(spark, data_dir, HISTORY_TABLE).select(*LINE_KEY, "line"), LINE_KEY)


def read_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, typed fields with label and ``error`` for every archived line."""
    parsed = parse_records(history_lines(spark, data_dir), "line", keep_text=False)
    return parsed.select(*LINE_KEY, *record_columns(), "error")


def valid_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid archived records with tags, label and the 38-value ``features``."""
    return valid_records(history_lines(spark, data_dir), "line", with_label=True)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and population deviation of each feature over the archive.

    The vectors are unpivoted to (position, value) and aggregated by position:
    38 groups, so the partial aggregate leaves each task with 38 rows to
    shuffle.
    """
    names = F.array(*[F.lit(n) for n in FEATURE_FIELDS])
    cells = valid_history_records(spark, data_dir).select(F.posexplode("features").alias("position", "x"))
    out = cells.groupBy("position").agg(
        F.count("x").alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("stddev"))
    return out.select(F.col("position").cast("int"), F.get(names, F.col("position")).alias("feature"),
                      "n", "min", "max", "mean", "stddev")


def duplicate_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts (trailing white space removed) that occur on two or more lines.

    A text held by a large share of the lines is combined map-side by the
    partial aggregate before the shuffle.
    """
    lines = history_lines(spark, data_dir).select(
        F.regexp_replace("line", r"\s+\z", "").alias("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_lines")).filter(F.col("n_lines") >= 2)


def history_label_mix_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived valid records per protocol type, service and label."""
    return (valid_history_records(spark, data_dir)
            .groupBy("protocol_type", "service", "label").agg(F.count(F.lit(1)).alias("n")))


def scored_history(spark: SparkSession, data_dir: str, model: ScoringModel,
                   multiplier: float = 0.0) -> DataFrame:
    records = valid_history_records(spark, data_dir)
    scored = distance_to_centroid(records, model.centers)
    return classify(attach_thresholds(scored, model.thresholds(multiplier)))


def score_history_records(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                          multiplier: float = 0.0) -> DataFrame:
    """Archived records scored like traffic, each with its label."""
    model = load_scoring_model(spark, data_dir, model_version)
    return scored_history(spark, data_dir, model, multiplier).select(
        *LINE_KEY, "protocol_type", "service", "label", "cluster", "distance", "threshold", "verdict")


def _actual(label: str = "label"):
    return F.when(F.col(label) == NORMAL_LABEL, F.lit("normal")).otherwise(F.lit("attack"))


def label_confusion_matrix(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                           multiplier: float = 0.0) -> DataFrame:
    """Counts of (actual, verdict) over labelled archived records; all four pairs present."""
    scored = score_history_records(spark, data_dir, model_version, multiplier).filter(
        F.col("label").isNotNull())
    counts = scored.groupBy(_actual().alias("actual"), "verdict").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, v) for a in ("attack", "normal") for v in ("anomalous", "normal")],
                                 "actual string, verdict string")
    return (grid.join(counts, ["actual", "verdict"], "left")
            .select("actual", "verdict", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def detection_rate_by_attack_label(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                                   multiplier: float = 0.0) -> DataFrame:
    """Share of each label's archived records called anomalous."""
    scored = score_history_records(spark, data_dir, model_version, multiplier).filter(
        F.col("label").isNotNull())
    return (scored.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum((F.col("verdict") == "anomalous").cast("bigint")).alias("n_anomalous"))
            .withColumn("detection_rate", F.col("n_anomalous") / F.col("n")))


def multiplier_precision_recall(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                                multipliers: list[float] | None = None) -> DataFrame:
    """Precision and recall against attack labels for several threshold multipliers.

    The records are scored once; each multiplier is a conditional count in
    the same aggregation.
    """
    ms = multipliers or EVALUATED_MULTIPLIERS
    model = load_scoring_model(spark, data_dir, model_version)
    records = valid_history_records(spark, data_dir).filter(F.col("label").isNotNull())
    scored = attach_stats(distance_to_centroid(records, model.centers), model)
    attack = F.col("label") != NORMAL_LABEL
    aggs = []
    for j, m in enumerate(ms):
        anomalous = _anomalous_at(m)
        aggs += [F.sum((attack & anomalous).cast("bigint")).alias(f"tp{j}"),
                 F.sum((~attack & anomalous).cast("bigint")).alias(f"fp{j}"),
                 F.sum((attack & ~anomalous).cast("bigint")).alias(f"fn{j}")]
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(m)).alias("multiplier"), F.coalesce(F.col(f"tp{j}"), F.lit(0)).alias("tp"),
                 F.coalesce(F.col(f"fp{j}"), F.lit(0)).alias("fp"),
                 F.coalesce(F.col(f"fn{j}"), F.lit(0)).alias("fn"))
        for j, m in enumerate(ms)]))
    out = wide.select(rows.alias("r")).select("r.*")
    return out.withColumns({
        "precision": F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))),
        "recall": F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))),
    })


def attach_stats(scored: DataFrame, model: ScoringModel) -> DataFrame:
    """Attach each cluster's mean and deviation (null without statistics)."""
    stats = model.stats.select(F.col("cluster").alias("__st_cluster"), "mean_distance", "stddev_distance")
    joined = scored.join(F.broadcast(stats), F.col("cluster") == F.col("__st_cluster"), "left")
    return joined.drop("__st_cluster")


def _anomalous_at(m: float):
    threshold = F.col("mean_distance") + F.lit(float(m)) * F.col("stddev_distance")
    return F.coalesce(threshold.isNotNull() & (F.col("distance") > threshold), F.lit(False))


def cluster_label_purity(spark: SparkSession, data_dir: str, model_version: int | None = 3) -> DataFrame:
    """Most common label per cluster and its share, over labelled archived records.

    The ranking window runs over (cluster, label) counts, at most k x labels rows.
    """
    scored = score_history_records(spark, data_dir, model_version).filter(F.col("label").isNotNull())
    counts = scored.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("cluster")
    ranked = counts.withColumns({
        "n": F.sum("c").over(w),
        "r": F.row_number().over(w.orderBy(F.desc("c"), F.asc("label"))),
    })
    return ranked.filter(F.col("r") == 1).select(
        "cluster", F.col("n").cast("bigint").alias("n"), F.col("label").alias("top_label"),
        (F.col("c") / F.col("n")).alias("top_share"))


def history_distances(spark: SparkSession, data_dir: str, model_version: int | None = 3,
                      store_path: str | None = None) -> DataFrame:
    model = load_scoring_model(spark, data_dir, model_version, store_path=store_path)
    return distance_to_centroid(valid_history_records(spark, data_dir), model.centers)


def build_cluster_stats(spark: SparkSession, data_dir: str, model_version: int = 3,
                        output_path: str | None = None, store_path: str | None = None) -> DataFrame:
    """Per-cluster count, mean and population deviation of archived-record distance.

    The statistics are also written as headerless
    ``cluster,mean_distance,stddev_distance`` text lines, the form thresholds
    are loaded from, to ``output_path`` (default: ``stats_version=V`` in a
    fresh folder under the session's checkpoint folder).  With ``store_path``
    the model is read from that store and its statistics are kept beside it,
    where scoring finds them.  The statistics are persisted so that writing and
    returning them share one evaluation.
    """
    from trafficscope.operators.distances import distance_stats
    from trafficscope.session import new_run_dir
    from trafficscope.sinks.model_store import ModelStore, write_stats_lines

    stats = distance_stats(history_distances(spark, data_dir, model_version, store_path)).persist()
    if output_path is None and store_path:
        output_path = ModelStore(spark, store_path).stats_version_path(model_version)
    path = output_path or f"{new_run_dir(spark, 'stats')}/stats_version={int(model_version)}"
    write_stats_lines(stats, path)
    return stats


def assign_history(spark: SparkSession, data_dir: str, model_version: int = 3) -> DataFrame:
    model = load_scoring_model(spark, data_dir, model_version)
    return assign_clusters(valid_history_records(spark, data_dir), model.centers, "features",
                           "cluster", None)
