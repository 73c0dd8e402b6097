"""A versioned model store: one Parquet folder per model version.

Each version is written whole with ``mode("overwrite")`` into its own folder,
so retrying a batch rewrites the same version and a reader never sees a mix.
A write that dies half way leaves an incomplete version, which readers skip
because they always pick the newest *complete* version.  A model that is
published with its statistics becomes complete only after they are written, so
scoring never sees one without the other.  Writing each step's
k rows also cuts the lineage of iterative and streaming training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from trafficscope.schema import DEFAULT_DIM, DEFAULT_K
from trafficscope.session import empty_table, path_exists
from trafficscope.sources.models import complete_versions, latest_complete_version, model_version


class ModelStore:
    """Model versions under ``path``; statistics versions beside them."""

    def __init__(self, spark: SparkSession, path: str, k: int = DEFAULT_K, dim: int = DEFAULT_DIM):
        self.spark = spark
        self.path = path.rstrip("/")
        self.k = k
        self.dim = dim

    @property
    def models_path(self) -> str:
        return f"{self.path}/models"

    @property
    def stats_path(self) -> str:
        return f"{self.path}/stats"

    def write(self, model: DataFrame, version: int) -> None:
        """Write (or rewrite) one version's ``cluster, center, weight`` rows."""
        (model.select(F.col("cluster").cast("int"), F.col("center").cast("array<double>"),
                      F.col("weight").cast("double"))
         .coalesce(1).write.mode("overwrite").parquet(f"{self.models_path}/model_version={int(version)}"))

    def write_versions(self, models: DataFrame) -> None:
        """Write (or rewrite) several versions in one job; ``models`` has their ``model_version`` beside each row."""
        _write_folders(models.select(F.col("cluster").cast("int"), F.col("center").cast("array<double>"),
                                     F.col("weight").cast("double"), "model_version"), "model_version").parquet(self.models_path)

    def all_versions(self) -> DataFrame:
        """Every stored row with its ``model_version``."""
        if not path_exists(self.spark, self.models_path):
            return empty_table(
                self.spark, "model_version bigint, cluster int, center array<double>, weight double")
        df = self.spark.read.parquet(self.models_path)
        return df.select(F.col("model_version").cast("bigint"), "cluster", "center", "weight")

    def latest_complete_version(self, below: int | None = None) -> int | None:
        return latest_complete_version(self.all_versions(), below, self.k, self.dim)

    def read(self, version: int) -> DataFrame:
        """One version's rows, without a look at the others."""
        path = f"{self.models_path}/model_version={int(version)}"
        if not path_exists(self.spark, path):
            return model_version(self.all_versions(), version)
        return self.spark.read.schema("cluster int, center array<double>, weight double").parquet(path)

    def publish(self, model: DataFrame, stats: DataFrame, version: int) -> None:
        """Make a model and its distance statistics visible together, as a new version.

        The statistics are written first and the model's rows last.  A publication that
        broke off can be repeated; a complete version is never written again.
        """
        done = complete_versions(self.all_versions(), self.k, self.dim).filter(F.col("model_version") == int(version))
        if done.isEmpty() or not self.has_stats(version):
            write_stats_lines(stats, self.stats_version_path(version))
            self.write(model, version)

    def publish_versions(self, models: DataFrame, stats: DataFrame) -> None:
        """Make several versions visible, each with its statistics; both tables have ``model_version``.

        As in :meth:`publish`, the statistics are written first.
        """
        lines = stats.select(_stats_line().alias("value"), F.col("model_version").alias("stats_version"))
        _write_folders(lines, "stats_version").text(self.stats_path)
        self.write_versions(models)

    def has_stats(self, version: int) -> bool:
        """Whether a version's statistics are there; they are one file, which appears whole."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.stats_version_path(version))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return files.exists(folder) and any(f.getPath().getName().startswith("part-") for f in files.listStatus(folder))

    def latest_published_version(self) -> int | None:
        """The newest complete version that has statistics, or None."""
        versions = complete_versions(self.all_versions(), self.k, self.dim).collect()
        newest_first = sorted((int(r["model_version"]) for r in versions), reverse=True)
        return next((v for v in newest_first if self.has_stats(v)), None)

    def stats_version_path(self, version: int) -> str:
        return f"{self.stats_path}/stats_version={int(version)}"

    def stats_lines(self) -> DataFrame:
        """Every stored statistics line, as ``stats_version, line_no, line``."""
        if not path_exists(self.spark, self.stats_path):
            return empty_table(self.spark, "stats_version bigint, line_no int, line string")
        lines = self.spark.read.schema("value string, stats_version bigint").text(self.stats_path)
        # a version has one line per cluster, so numbering its lines in one task is cheap
        order = Window.partitionBy("stats_version").orderBy(F.monotonically_increasing_id())
        return lines.select("stats_version", F.row_number().over(order).alias("line_no"), F.col("value").alias("line"))


def _write_folders(rows: DataFrame, version: str) -> DataFrameWriter:
    """A writer that replaces the folders of the versions in ``rows``, one file each, and leaves the others."""
    return rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(version)


def _stats_line() -> Column:
    return F.concat_ws(",", F.col("cluster").cast("double").cast("string"),
                       F.col("mean_distance").cast("string"), F.col("stddev_distance").cast("string"))


def write_stats_lines(stats: DataFrame, path: str) -> None:
    """Write statistics as the headerless text form that thresholds are loaded from."""
    stats.select(_stats_line().alias("value")).coalesce(1).write.mode("overwrite").text(path)
