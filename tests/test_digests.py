"""Digests against matching every message with every subscription."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trafficscope.plans import digests as digests_module
from trafficscope.plans.alerts import anomalous_traffic
from trafficscope.plans.digests import daily_subscriber_digests, digests

SUBSCRIPTION = "subscriber string, protocol_type string, service string, created_at timestamp, cancelled_at timestamp"


def by_hand(messages, subscriptions, k):
    """{(subscriber, day): (messages in order, count)}; messages are (topic, partition, offset, channel, distance, time)."""
    got = defaultdict(set)
    for who, protocol, service, since, until in subscriptions:
        protocol, service = (t and t.strip().lower() or None for t in (protocol, service))
        for m in messages:
            p, s = m[3].split(".", 1)
            if protocol in (None, p) and service in (None, s) and since <= m[5] and (until is None or until > m[5]):
                got[who, m[5].date()].add(m)
    wanted = {}
    for key, found in got.items():
        level, last, ranked = 0, None, []
        for m in sorted(found, key=lambda m: -m[4]):
            level += last is not None and last * (1 - 1e-9) > m[4]
            last = m[4]
            ranked.append((level, m[:3]))
        wanted[key] = [m for _, m in sorted(ranked)[:k]], len(found)
    return wanted


def as_lists(rows):
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[r.subscriber, r.day].append((r.topic, r.partition, r.offset))
        assert r["rank"] == len(got[r.subscriber, r.day])
    return {k: (v, next(r.n_anomalous for r in rows if (r.subscriber, r.day) == k)) for k, v in got.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_subscriptions(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    messages = [tuple(r) for r in anomalous_traffic(spark, data)[0].select(
        "topic", "partition", "offset", "channel", "distance", "timestamp").collect()]
    subscriptions = [tuple(r) for r in spark.read.parquet(f"{data}/subscriptions.parquet").select(
        "subscriber", "protocol_type", "service", "created_at", "cancelled_at").collect()]
    got = as_lists(daily_subscriber_digests(spark, data).collect())
    assert got and got == by_hand(messages, subscriptions, 10)


def test_subscriptions_that_begin_and_end_amid_the_traffic(spark):
    draw, start = random.Random(11), dt.datetime(2026, 3, 2, 22)
    moments = [start + dt.timedelta(seconds=draw.choice([0, 30, 59.5, 60]) + 60 * draw.randint(0, 2_000)) for _ in range(120)]
    distance = [5.0, 5.0 * (1 + 4e-10), 5.0 * (1 - 3e-10), 7.0, 0.0, 1e9]
    messages = [("t", i % 3, i, draw.choice(["tcp.http", "tcp.dns", "udp.dns", "TCP.http"]), draw.choice(distance), draw.choice(moments))
                for i in range(600)]
    subscriptions = [(f"s{draw.randint(0, 9)}", draw.choice([None, " TCP", "udp", ""]), draw.choice([None, "http", "dns"]),
                      draw.choice(moments), draw.choice([None, *moments])) for _ in range(40)]
    subscriptions += subscriptions[:5]
    table = spark.createDataFrame(messages, "topic string, partition int, offset long, channel string, distance double, timestamp timestamp")
    tagged = table.withColumns({t: F.split_part("channel", F.lit("."), F.lit(i + 1)) for i, t in enumerate(["protocol_type", "service"])})
    for k in (1, 4):
        got = as_lists(digests(tagged.repartition(3), spark.createDataFrame(subscriptions, SUBSCRIPTION), k).collect())
        assert got and got == by_hand(messages, subscriptions, k)
    assert digests(tagged, spark.createDataFrame([], SUBSCRIPTION), 3).count() == 0
    assert digests(tagged.limit(0), spark.createDataFrame(subscriptions, SUBSCRIPTION), 3).count() == 0


def test_followed_times_are_never_broadcast(spark, small_dir, monkeypatch):
    plans, store = {}, digests_module.stored
    monkeypatch.setattr(digests_module, "stored", lambda df, name: plans.setdefault(name, df) and store(df, name))
    daily_subscriber_digests(spark, small_dir)
    plan = plans["digest-parts"]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
