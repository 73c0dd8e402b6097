"""How far the traffic has moved away from the archived records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trafficscope.functions.numeric import utc_date
from trafficscope.operators.records import valid_records
from trafficscope.plans.history import valid_history_records
from trafficscope.plans.scoring import traffic_messages
from trafficscope.schema import FEATURE_FIELDS
from trafficscope.session import stored

# Value blocks per doubling; they only spread the work.
BLOCKS_PER_DOUBLING = 256

# Products of two counts are compared exactly.
COUNT = "decimal(18,0)"


def value_block(x: Column) -> Column:
    """A whole number that never falls as ``x`` rises."""
    return F.floor(F.signum(x) * F.log2(F.abs(x) + 1.0) * BLOCKS_PER_DOUBLING).cast("long")


def largest_share_gaps(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per day and position, the largest gap between two cumulative distributions: ``day, position, n, drift``.

    ``counts`` has the number ``n`` of each value ``x`` per position and day, and the
    reference under a null day; ``totals`` has ``day, n_day, n_reference``.  The gap is
    largest at one of the day's own values or just below one, so no day is compared with
    values it lacks.  Values are first compared within blocks.  What came before a block
    shifts all gaps within it alike, so afterwards each block needs only its largest and
    smallest gap, and no feature's values have to be put in order by one task.
    """
    reference = F.when(F.col("day").isNull(), F.col("n")).otherwise(0)
    in_block = Window.partitionBy("position", "block").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    at_value = Window.partitionBy("position", "block", "x")
    of_day = Window.partitionBy("position", "block", "day").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("block", value_block(F.col("x"))).withColumns({
        "reference_upto": F.sum(reference).over(in_block), "reference_here": F.sum(reference).over(at_value),
        "upto": F.sum("n").over(of_day)}).join(F.broadcast(totals), F.col("day") == F.col("of_day"), "left")

    def gap(ours: Column, others: Column) -> Column:  # in units of 1 / (n_day * n_reference)
        return others.cast(COUNT) * F.col("n_day").cast(COUNT) - ours.cast(COUNT) * F.col("n_reference").cast(COUNT)

    at = gap(F.col("upto"), F.col("reference_upto"))
    below = gap(F.col("upto") - F.col("n"), F.col("reference_upto") - F.col("reference_here"))
    blocks = placed.groupBy("position", "block", "day").agg(
        F.sum("n").alias("n"), F.max(F.greatest(at, below)).alias("high"), F.min(F.least(at, below)).alias("low"),
        F.first("n_day").alias("n_day"), F.first("n_reference").alias("n_reference"))
    earlier = Window.partitionBy("position").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    earlier_of_day = Window.partitionBy("position", "day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifted = blocks.withColumns({
        "reference_before": F.coalesce(F.sum(reference).over(earlier), F.lit(0)),
        "before": F.coalesce(F.sum("n").over(earlier_of_day), F.lit(0))}).where("day IS NOT NULL")
    shift = gap(F.col("before"), F.col("reference_before"))
    largest = F.max(F.greatest(F.abs(shift + F.col("high")), F.abs(shift + F.col("low")))).cast("double")
    n, n_reference = F.first("n_day"), F.first("n_reference")
    return shifted.groupBy("day", "position").agg(
        n.alias("n"), F.when(n_reference > 0, largest / (n.cast("double") * n_reference)).alias("drift"))


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each day's traffic from the archive, feature by feature.

    0 means the same distribution, 1 that no values overlap; null without archived records.
    """
    traffic = valid_records(traffic_messages(spark, data_dir, extra=("timestamp",)), "value", with_fields=()).select(
        utc_date(F.col("timestamp")).alias("day"), "features")
    archive = valid_history_records(spark, data_dir).select(F.lit(None).cast("date").alias("day"), "features")
    counts = stored(traffic.unionByName(archive).select("day", F.posexplode("features").alias("position", "x"))
                    .groupBy("day", "position", "x").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    sizes = counts.where("position = 0").groupBy("day").agg(F.sum("n").alias("n_day"))
    n_reference = sizes.where("day IS NULL").agg(F.coalesce(F.sum("n_day"), F.lit(0)).alias("n_reference"))
    totals = sizes.where("day IS NOT NULL").withColumnRenamed("day", "of_day").join(F.broadcast(n_reference))
    names = F.array(*map(F.lit, FEATURE_FIELDS))
    return largest_share_gaps(counts, totals).select("day", F.get(names, "position").alias("feature"), "n", "drift")
