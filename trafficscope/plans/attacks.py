"""Naming the kind of attack behind a message."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.operators.records import valid_records
from trafficscope.plans.history import valid_history_records
from trafficscope.plans.scoring import traffic_messages
from trafficscope.session import stored
from trafficscope.sources.traffic import MESSAGE_KEY


def fit_attack_names(labelled: DataFrame, trees: int = 20, depth: int = 12, seed: int = 42) -> PipelineModel:
    """A random forest that predicts ``label`` from ``features``.

    Repeated records are learnt from once, with their number as weight.  Fixed partitions
    in a fixed order make the forest's own random draws, and so the model, the same
    however the records were stored.
    """
    merged = labelled.groupBy("features", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    n = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = merged.repartition(n, "features").sortWithinPartitions("features", "label")
    rows = in_order.select("label", "weight", array_to_vector("features").alias("vector"))
    names = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc").fit(rows)
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label_index", weightCol="weight", predictionCol="predicted_index",
        numTrees=trees, maxDepth=depth, maxBins=128, seed=seed)
    back = IndexToString(inputCol="predicted_index", outputCol="predicted_label", labels=names.labels)
    return Pipeline(stages=[forest, back]).fit(names.transform(rows))


def name_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label that each valid message would have in the archive, ``normal.`` for no attack.

    Learnt from archived records whose label ends in a full stop; others are damaged.  A
    message's own label is passed through for checking and plays no part in the prediction.
    """
    known = stored(valid_history_records(spark, data_dir).where(F.col("label").endswith(".")).select("features", "label"),
                   "labelled-records")
    messages = valid_records(traffic_messages(spark, data_dir), "value", with_fields=(), with_label=True)
    labels = [r["label"] for r in known.select("label").distinct().limit(2).collect()]
    if len(labels) < 2:
        named = messages.withColumn("predicted_label", F.lit(labels[0] if labels else None).cast("string"))
    else:
        vectors = messages.select(*MESSAGE_KEY, "label", array_to_vector("features").alias("vector"))
        named = fit_attack_names(known).transform(vectors)
    return named.select(*MESSAGE_KEY, "label", "predicted_label")
