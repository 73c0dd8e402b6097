"""Subscriptions of the front end and the feeds they receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.functions.numeric import strip_white
from trafficscope.plans.scoring import score_traffic_batch
from trafficscope.sources.tables import read_table

SUBSCRIPTIONS_TABLE = "subscriptions"
TAGS = ["protocol_type", "service"]


def tidy_tag(tag: str):
    t = F.lower(strip_white(F.col(tag)))
    return F.when(t != "", t)


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions with tidied tags, an entry made twice merged into one.

    Tags are trimmed of white space and lower-cased (full-width letters stay
    as they are); an empty tag means any.  The merged entry keeps the lowest
    id and the earliest creation time.
    """
    subs = read_table(spark, data_dir, SUBSCRIPTIONS_TABLE).filter(F.col("cancelled_at").isNull())
    tidy = subs.select("subscription_id", "subscriber", *[tidy_tag(t).alias(t) for t in TAGS], "created_at")
    return (tidy.groupBy("subscriber", *TAGS)
            .agg(F.min("subscription_id").alias("subscription_id"), F.min("created_at").alias("created_at"))
            .select("subscription_id", "subscriber", *TAGS, "created_at"))


def subscriber_feed_counts(spark: SparkSession, data_dir: str, model_version: int | None = None,
                           multiplier: float = 0.0) -> DataFrame:
    """Normal and anomalous verdicts carried by every active subscription's feed.

    The scored traffic is first reduced to counts per channel at all four
    levels of detail (both tags, either one, neither) with a cube, so a
    wildcard subscription is an equi-join on the null-safe tag pair and no
    subscription is ever matched against individual records.
    """
    scored = score_traffic_batch(spark, data_dir, model_version, multiplier)
    anomalous = (F.col("verdict") == "anomalous").cast("bigint")
    cube = (scored.cube(*TAGS)
            .agg(F.sum(1 - anomalous).alias("n_normal"), F.sum(anomalous).alias("n_anomalous"))
            .select(*[F.col(t).alias(f"__{t}") for t in TAGS], "n_normal", "n_anomalous"))
    subs = clean_subscriptions(spark, data_dir)
    cond = None
    for t in TAGS:
        c = subs[t].eqNullSafe(cube[f"__{t}"])
        cond = c if cond is None else cond & c
    joined = subs.join(cube, cond, "left")
    return joined.select("subscription_id", "subscriber",
                         F.coalesce("n_normal", F.lit(0)).cast("bigint").alias("n_normal"),
                         F.coalesce("n_anomalous", F.lit(0)).cast("bigint").alias("n_anomalous"))
