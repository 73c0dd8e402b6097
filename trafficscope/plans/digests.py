"""Daily digests of the worst anomalies for each subscriber.

Subscribers share most of what they follow, so the traffic is summed up once per
channel and day, and again per minute: how many anomalies, and which may lead.  A
subscription takes whole days where it can, whole minutes on the day it begins or ends,
and single messages only within the minute it begins or ends in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trafficscope.plans.alerts import anomalous_traffic
from trafficscope.plans.subscriptions import SUBSCRIPTIONS_TABLE, TAGS, tidy_tag
from trafficscope.session import stored
from trafficscope.sources.tables import read_table
from trafficscope.sources.traffic import MESSAGE_KEY

DAY, MINUTE = 86_400_000_000, 60_000_000  # microseconds
FOREVER = (1 << 62) // DAY * DAY

# Distances this close to each other, relative to their size, are ties.
TIE = 1e-9

MESSAGE = [*MESSAGE_KEY, "channel", "distance"]


def cell(shift: float) -> Column:
    """The cell of a distance on a grid one tie wide."""
    return F.floor(F.log(F.greatest("distance", F.lit(1e-300))) / TIE + shift)


def leading(messages: DataFrame, group: list[str], k: int) -> DataFrame:
    """The messages of each group that can be among its ``k`` largest distances, at most ``2 * k``.

    Ties are broken by message key, but whether two distances tie may depend on others
    between them.  So distances are ranked by cells one tie wide, on two grids half a cell
    apart: close distances share a cell on at least one of them.
    """
    def place(shift: float) -> Column:
        return F.row_number().over(Window.partitionBy(*group).orderBy(cell(shift).desc(), *MESSAGE_KEY))

    ranked = messages.withColumns({"place": place(0.0), "other_place": place(0.5)})
    return ranked.where((F.col("place") <= k) | (F.col("other_place") <= k)).drop("place", "other_place")


def leading_parts(parts: DataFrame, group: list[str], k: int) -> DataFrame:
    """The parts of each group in which one of its ``k`` largest distances can be; ``distance`` is a part's largest.

    Where ``k`` other parts have a message in a higher cell on both grids, :func:`leading`
    would keep none of a part's messages.
    """
    def place(shift: float) -> Column:
        return F.rank().over(Window.partitionBy(*group).orderBy(cell(shift).desc()))

    ranked = parts.withColumns({"place": place(0.0), "other_place": place(0.5)})
    return ranked.where((F.col("place") <= k) | (F.col("other_place") <= k)).drop("place", "other_place")


def largest(messages: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` largest distances of each group with their ``rank``; ties in order of the message key."""
    by_size = Window.partitionBy(*group).orderBy(F.desc("distance"), *MESSAGE_KEY)
    falls = F.lag("distance").over(by_size) * (1 - TIE) > F.col("distance")
    ranked = leading(messages, group, k).withColumn("falls", F.coalesce(falls, F.lit(False)).cast("int")).withColumn(
        "level", F.sum("falls").over(by_size)).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group).orderBy("level", *MESSAGE_KEY)))
    return ranked.where(F.col("rank") <= k).drop("falls", "level")


def followed_times(subscriptions: DataFrame, channels: DataFrame) -> DataFrame:
    """``subscriber``, tags, ``since`` and ``until``: when each subscriber followed a channel, without overlaps.

    A missing tag of a subscription stands for all.  Each channel is looked up under the
    four ways to subscribe to it.
    """
    ways = [F.struct(F.when(F.lit(p), F.col(TAGS[0])).alias("p"), F.when(F.lit(s), F.col(TAGS[1])).alias("s"))
            for p in (True, False) for s in (True, False)]
    asked = subscriptions.select(
        "subscriber", *[tidy_tag(t).alias(f"asked_{t}") for t in TAGS], F.unix_micros("created_at").alias("since"),
        F.coalesce(F.unix_micros("cancelled_at"), F.lit(FOREVER)).alias("until")).where("since < until").distinct()
    offered = channels.select(*TAGS, F.explode(F.array(*ways)).alias("way"))
    times = asked.join(offered, F.col(f"asked_{TAGS[0]}").eqNullSafe(F.col("way.p"))
                       & F.col(f"asked_{TAGS[1]}").eqNullSafe(F.col("way.s")))
    of_both = ["subscriber", *TAGS]
    in_order = Window.partitionBy(*of_both).orderBy("since", "until")
    pause = F.col("since") > F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return times.withColumn("begins", F.coalesce(pause, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("begins").over(in_order)).groupBy(*of_both, "span").agg(
        F.min("since").alias("since"), F.max("until").alias("until")).drop("span")


def _summed(messages: DataFrame, candidates: DataFrame, unit: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Per channel and ``unit`` of time the number of anomalies with those that may lead, and the latter as rows."""
    group = [*TAGS, "day", unit] if unit != "day" else [*TAGS, "day"]
    top = stored(leading(candidates, group, k), f"leading-per-{unit}")
    lists = top.groupBy(*group).agg(F.collect_list(F.struct(*MESSAGE)).alias("top"), F.max("distance").alias("distance"))
    counted = messages.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).hint("merge").join(lists, group)
    return stored(counted.withColumns({"unit": F.lit(unit), "number": F.col(unit)}), f"anomalies-per-{unit}"), top


def digests(anomalous: DataFrame, subscriptions: DataFrame, k: int) -> DataFrame:
    """Per subscriber and day the ``k`` largest distances among the anomalies they followed at the time.

    A day of a channel first counts with its largest distance alone.  Its messages are
    looked up only for subscribers to whom it may give one of the ``k``.  Followed times
    take little room when stored but are many rows, so these joins never broadcast them.
    """
    at = F.unix_micros("timestamp")
    messages = stored(anomalous.select(
        *MESSAGE, *TAGS, at.alias("at"), F.floor(at / DAY).alias("day"), F.floor(at / MINUTE).alias("minute")), "anomalies")
    minutes, leading_by_minute = _summed(messages, messages, "minute", k)
    days, _ = _summed(messages, leading_by_minute, "day", k)

    def whole(unit: str, width: int) -> Column:
        return (F.col(unit) * width >= F.col("since")) & ((F.col(unit) + 1) * width <= F.col("until"))

    def ends(width: int) -> Column:  # the units of time in which an interval begins and ends
        return F.explode(F.array_distinct(F.array(F.floor(F.col("since") / width), F.floor(F.col("until") / width))))

    times = stored(followed_times(subscriptions, messages.select(*TAGS).distinct()), "followed-times")
    span = messages.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    each_day = times.join(F.broadcast(span)).withColumns({
        "first": F.greatest("first", F.floor(F.col("since") / DAY)), "last": F.least("last", F.floor(F.col("until") / DAY))})
    each_day = each_day.where("first <= last").withColumn("day", F.explode(F.sequence("first", "last"))).where(whole("day", DAY))
    partial_day = times.withColumn("day", ends(DAY)).where(~whole("day", DAY))
    partial_minute = times.withColumn("minute", ends(MINUTE)).where(~whole("minute", MINUTE))
    within = (F.col("at") >= F.col("since")) & (F.col("at") < F.col("until"))
    place, message = [*TAGS, "unit", "number"], F.struct(*MESSAGE)
    parts = [
        each_day.hint("merge").join(days.drop("top"), [*TAGS, "day"]),
        partial_day.hint("merge").join(minutes.drop("top"), [*TAGS, "day"]).where(whole("minute", MINUTE)),
        partial_minute.hint("merge").join(messages, [*TAGS, "minute"]).where(within).withColumns(
            {"n": F.lit(1).cast("long"), "unit": F.lit("message"), "number": F.col("at"), "message": message}),
    ]
    group = ["subscriber", "date"]
    first, *others = [p.withColumn("date", F.date_from_unix_date(F.col("day").cast("int"))).select(
        *group, "n", "distance", *place, *(["message"] if "message" in p.columns else [])) for p in parts]
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    received = stored(first, "digest-parts")
    counts = received.groupBy(*group).agg(F.sum("n").alias("n_anomalous"))
    best = leading_parts(received, group, k)
    lists = days.select(*place, "top").unionByName(minutes.select(*place, "top"))
    found = best.where("message IS NULL").hint("merge").join(lists, place).select(*group, F.explode("top").alias("message")).unionByName(
        best.where("message IS NOT NULL").select(*group, "message"))
    return largest(found.select(*group, "message.*"), group, k).hint("merge").join(counts, group).withColumnRenamed("date", "day")


def daily_subscriber_digests(spark: SparkSession, data_dir: str, k: int = 10, multiplier: float = 0.0,
                             model_version: int | None = None) -> DataFrame:
    """One digest per subscriber and day: the worst anomalies in the traffic they followed at the time.

    A message counts once for a subscriber, however many of their subscriptions cover
    it.  Cancelled subscriptions count for the time before they were cancelled.
    """
    anomalous, _ = anomalous_traffic(spark, data_dir, multiplier, model_version)
    return digests(anomalous, read_table(spark, data_dir, SUBSCRIPTIONS_TABLE), k).select(
        "subscriber", "day", "rank", *MESSAGE, "n_anomalous")
