"""Alert reports, evolving thresholds and the version audit against plain SQL, and the laws they keep."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from trafficscope.plans import alerts, evolving
from trafficscope.plans.alerts import incidents

KEY = ["topic", "partition", "offset"]


def plain(value):
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if getattr(value, "tzinfo", None) else value


def same(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-9) if isinstance(a, float) and b is not None else a == b


def with_traffic(spark, data_dir, folder, change):
    """A copy of the stored tables in which only the traffic feed is changed."""
    os.makedirs(folder)
    for table in os.listdir(data_dir):
        if table != "traffic_feed.parquet":
            os.symlink(os.path.join(data_dir, table), os.path.join(folder, table))
    change(spark.read.parquet(f"{data_dir}/traffic_feed.parquet")).write.parquet(f"{folder}/traffic_feed.parquet")
    return folder


def test_later_days_change_no_earlier_row(spark, small_dir, tmp_dir):
    until = dt.date(2026, 3, 5)
    shorter = with_traffic(spark, small_dir, f"{tmp_dir}/past", lambda t: t.where(F.to_date("timestamp") <= F.lit(until)))
    rows = {r[:3]: r for r in map(tuple, evolving.score_with_evolving_thresholds(spark, small_dir).collect()) if r[3] <= until}
    past = {r[:3]: r for r in map(tuple, evolving.score_with_evolving_thresholds(spark, shorter).collect())}
    assert past.keys() == rows.keys() and len({r[3] for r in past.values()}) > 1
    assert all(same(a, b) for k in past for a, b in zip(past[k][:7], rows[k][:7]))


def test_larger_multiplier_never_adds_anomalies(spark, small_dir):
    flagged = [{tuple(r)[:3] for r in evolving.score_with_evolving_thresholds(spark, small_dir, m).where(
        "verdict = 'anomalous'").collect()} for m in (0.5, 2.0)]
    assert flagged[1] < flagged[0]


def grouped(events, gap):
    """Incidents one event at a time."""
    found = []
    for channel, at, distance in sorted(events):
        last = found[-1] if found else None
        if last and last[0] == channel and at - last[2] <= gap:
            found[-1] = (channel, last[1], at, last[3] + 1, max(last[4], distance))
        else:
            found.append((channel, at, at, 1, distance))
    return sorted(found)


def test_incidents_of_a_busy_channel(spark):
    draw = random.Random(3)
    start = dt.datetime(2026, 3, 2)
    events = [(draw.choice(["tcp.http"] * 8 + ["udp.dns", "TCP.http"]),
               start + dt.timedelta(seconds=draw.choice([0, 1, 60, 299, 300, 301]) + 300 * draw.randint(0, 400)), draw.random())
              for _ in range(900)] * 2
    table = spark.createDataFrame(events, "channel string, timestamp timestamp, distance double").repartition(5)
    counts = []
    for gap in (0, 0.5, 60, 300, 5_000):
        got = sorted(map(tuple, incidents(table, gap).collect()))
        assert got == grouped(events, dt.timedelta(seconds=gap))
        assert sum(r[3] for r in got) == len(events)
        counts.append(len(got))
    assert counts == sorted(counts, reverse=True)
    assert incidents(table.limit(0), 300).count() == 0


def test_shares_of_all_features_sum_to_one(spark, small_dir):
    sums = alerts.explain_anomalies(spark, small_dir, k=38).groupBy(*KEY).agg(F.sum("share").alias("s"), F.count("*").alias("n"))
    rows = sums.collect()
    assert rows and all(r.n == 38 and r.s == pytest.approx(1.0) for r in rows)


def test_window_join_broadcasts_nothing_that_grows(spark, small_dir):
    plan = alerts.score_traffic_by_window(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "traffic_arrivals" in plan
    assert plan.count("BroadcastExchange") == 1  # the thresholds, one row per cluster
