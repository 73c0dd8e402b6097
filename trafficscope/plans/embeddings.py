"""The nearest-centre anomaly test applied to another dense numeric data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficscope.functions.vector import all_finite
from trafficscope.operators.distances import distance_stats
from trafficscope.operators.nearest import collect_centers, distance_to_centroid
from trafficscope.operators.thresholds import attach_thresholds, classify, compute_thresholds
from trafficscope.sources.tables import read_table


def fixed_centre_outliers(vectors: DataFrame, id_col: str, dim: int, n_centers: int = 8,
                          multiplier: float = 2.0) -> DataFrame:
    """Score vectors against the ``n_centers`` lowest-id vectors as centres.

    Rows whose vector is null, holds a null or non-finite value, or has the
    wrong length are left out.  Thresholds are mean + multiplier x population
    deviation of the distances of each centre's members.
    """
    ok = (vectors.filter(F.col("features").isNotNull() & (F.size("features") == dim)
                         & all_finite(F.col("features"))))
    seeds = ok.orderBy(id_col).limit(n_centers)
    seed_ids = seeds.select(id_col)
    # The window ranks only the n_centers seed rows.
    model = seeds.select((F.row_number().over(Window.orderBy(id_col)) - 1).cast("int").alias("cluster"),
                         F.col("features").alias("center"))
    centers = collect_centers(model, dim)
    members = ok.join(F.broadcast(seed_ids), id_col, "left_anti")
    scored = distance_to_centroid(members, centers)
    stats = distance_stats(scored)
    judged = classify(attach_thresholds(scored, compute_thresholds(stats, multiplier)))
    return judged.select(id_col, "cluster", "distance", "threshold", "verdict")


def embedding_outliers(spark: SparkSession, data_dir: str, n_centers: int = 8, dim: int = 64) -> DataFrame:
    """Embeddings against their eight lowest-id members as centres."""
    emb = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("features"))
    return fixed_centre_outliers(emb, "vec_id", dim, n_centers)
