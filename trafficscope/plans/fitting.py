"""Models fitted from the archived records: from many random starts, with scaled features, and into service."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.operators.distances import distance_stats
from trafficscope.operators.kmeans import model_rows, random_centers
from trafficscope.operators.model_batch import ScaledModel, batch_sums, fit_together, nearest_in_each
from trafficscope.operators.nearest import collect_centers, distance_to_centroid
from trafficscope.plans.history import NORMAL_LABEL, valid_history_records
from trafficscope.plans.scoring import load_scoring_model, scored_traffic
from trafficscope.schema import DEFAULT_K, FEATURE_FIELDS, N_FEATURES, RATE_FIELDS
from trafficscope.session import new_run_dir, stored
from trafficscope.sinks.model_store import ModelStore
from trafficscope.sources.models import model_version, read_model_centers
from trafficscope.sources.traffic import MESSAGE_KEY


def feature_grain(n: int) -> np.ndarray:
    """Rounding steps that keep feature sums over ``n`` records exact: 1 for whole numbers, finer for rates."""
    rate = 10.0 ** -max(2, min(12, math.floor(math.log10(2**53 / max(n, 1)))))
    return np.array([rate if f in RATE_FIELDS else 1.0 for f in FEATURE_FIELDS])


def fit_best_random_start(spark: SparkSession, data_dir: str, starts: int = 5, passes: int = 10, seed: int = 42,
                          k: int = DEFAULT_K, store_path: str | None = None) -> DataFrame:
    """Fit the archived records from several random models at once, and keep the one that fits best.

    All starts share every pass over the records.  One row per start and cluster; the
    model with the lowest sum of squared distances is chosen and written to the model
    store (a fresh folder unless ``store_path`` is given) as its next version.
    """
    records = stored(valid_history_records(spark, data_dir).select("features"), "history-features")
    drawn = [collect_centers(random_centers(spark, k, N_FEATURES, seed=seed + (i << 32))).matrix for i in range(starts)]
    grain = feature_grain(records.count())
    models, weights = fit_together(records, [ScaledModel(c) for c in drawn], passes, grain=grain)
    cost = batch_sums(records, models, grain).cost
    best = int(np.argmin(cost))
    fitted = [model_rows(spark, range(k), m.centers, w) for m, w in zip(models, weights)]
    store = ModelStore(spark, store_path or new_run_dir(spark, "best-start"), k)
    store.write(fitted[best], (store.latest_complete_version() or 0) + 1)
    rows = [(i, int(c), m.centers[c].tolist(), float(w[c]), float(cost[i]), i == best)
            for i, (m, w) in enumerate(zip(models, weights)) for c in range(k)]
    return spark.createDataFrame(
        rows, "start int, cluster int, center array<double>, weight double, cost double, chosen boolean")


def feature_scale(records: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each feature; the deviation is 0 exactly if all values are equal."""
    x = [F.get("features", F.lit(i)) for i in range(N_FEATURES)]
    row = records.agg(F.array(*map(F.avg, x)), F.array(*[
        F.when(F.min(v) == F.max(v), 0.0).otherwise(F.stddev_pop(v)) for v in x])).first()
    return tuple(np.array([v or 0.0 for v in values]) for values in row)


def compare_feature_scaling(spark: SparkSession, data_dir: str, start_version: int = 0) -> DataFrame:
    """Whether standardised features find attacks better than raw ones, both fitted and judged on the archive.

    A record counts as anomalous when it is farther from its centre than its cluster's
    mean.  Both models are fitted in the same pass and assigned in another.
    """
    records = stored(valid_history_records(spark, data_dir).select("label", "features"), "labelled-features")
    start = collect_centers(model_version(read_model_centers(spark, data_dir), start_version)).matrix
    models, _ = fit_together(records, [ScaledModel(start), ScaledModel(start, *feature_scale(records))], passes=1)
    names = F.array(F.lit("raw"), F.lit("standardised"))
    scored = stored(nearest_in_each(records, models), "scaled-distances").select(
        "label", F.explode(F.arrays_zip(names.alias("scaling"), "clusters", "distances")).alias("m")).select(
        "label", "m.scaling", F.col("m.clusters").alias("cluster"), F.col("m.distances").alias("distance"))
    means = scored.groupBy("scaling", "cluster").agg(F.avg("distance").alias("mean_distance"))
    attack, anomalous = F.col("label") != NORMAL_LABEL, F.col("distance") > F.col("mean_distance")
    counts = scored.where("label IS NOT NULL").join(means, ["scaling", "cluster"]).groupBy("scaling").agg(
        F.count_if(attack & anomalous).alias("tp"), F.count_if(~attack & anomalous).alias("fp"),
        F.count_if(attack & ~anomalous).alias("fn"), F.count_if(~attack & ~anomalous).alias("tn"))
    both = spark.createDataFrame([("raw",), ("standardised",)], "scaling string")
    return both.join(counts, "scaling", "left").na.fill(0).withColumns({
        "precision": F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))})


def rebuild_and_score_traffic(spark: SparkSession, data_dir: str, multiplier: float = 0.0, start_version: int = 0,
                              store_path: str | None = None) -> DataFrame:
    """Build a detector from the archived records alone, put it into service, and score all traffic with it.

    The model takes one k-means step from a stored starting model; its thresholds come
    from the archived records' distances to it.  Both are published as one version of
    the model store and read back from there.
    """
    records = stored(valid_history_records(spark, data_dir).select("features"), "history-features")
    start = collect_centers(model_version(read_model_centers(spark, data_dir), start_version))
    (model,), (weights,) = fit_together(records, [ScaledModel(start.matrix)], passes=1)
    fitted = model_rows(spark, start.ids, model.centers, weights)
    store = ModelStore(spark, store_path or new_run_dir(spark, "rebuilt-detector"))
    version = (store.latest_complete_version() or start_version) + 1
    store.publish(fitted, distance_stats(distance_to_centroid(records, collect_centers(fitted))), version)
    detector = load_scoring_model(spark, data_dir, store_path=store.path)
    return scored_traffic(spark, data_dir, detector, multiplier).select(
        *MESSAGE_KEY, "protocol_type", "service", "cluster", "distance", "threshold", "verdict")
