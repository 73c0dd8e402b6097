import pytest
from pyspark.sql import functions as F

from trafficscope.operators.thresholds import (
    attach_thresholds, classify, compute_thresholds, load_thresholds, parse_cluster_stats,
    rejected_stats_versions, version_stats,
)


def _stats(spark, rows):
    return spark.createDataFrame(rows, "stats_version bigint, line_no int, line string")


def test_threshold_verdict_cases(spark):
    stats = _stats(spark, [(1, 1, "1.0,10.0,2.5E-1"), (1, 2, "0.0,5.0,2.0")])
    cases = [(0, 5.0, 0.0, 5.0, "normal"), (0, 6.0, 0.0, 5.0, "anomalous"), (0, 6.0, 2.0, 9.0, "normal"),
             (1, 10.75, 2.0, 10.5, "anomalous"), (2, 1e9, 2.0, None, "normal")]
    for cluster, distance, m, thr, verdict in cases:
        t = compute_thresholds(version_stats(stats, 1), m)
        df = spark.createDataFrame([(cluster, distance)], "cluster int, distance double")
        row = classify(attach_thresholds(df, t)).collect()[0]
        assert row["threshold"] == thr and row["verdict"] == verdict


def test_parse_marks_bad_lines_and_skips_blank(spark):
    stats = _stats(spark, [(1, 1, " 65.0 , 5625.71, 9897.97 "), (1, 2, "   "), (1, 3, "x,1,2"),
                           (1, 4, "100.0,1,2"), (1, 5, "1.5,1,2"), (1, 6, "3,1"), (1, 7, "4,1,NaN"),
                           (1, 8, "7.0,1e-14,7.105427357601002e-15")])
    rows = {r["line_no"]: r for r in parse_cluster_stats(stats).collect()}
    assert 2 not in rows
    assert rows[1]["cluster"] == 65 and rows[1]["error"] is None and rows[1]["mean_distance"] == 5625.71
    for bad in (3, 4, 5, 6, 7):
        assert rows[bad]["error"] == "invalid" and rows[bad]["cluster"] is None
    assert rows[8]["error"] is None and rows[8]["stddev_distance"] == 7.105427357601002e-15


def test_versions_with_bad_lines_or_repeats_are_rejected(spark):
    stats = _stats(spark, [(1, 1, "0,1,1"), (1, 2, ""), (2, 1, "0,1,1"), (2, 2, "0,2,2"),
                           (3, 1, "0,1,1"), (3, 2, "oops")])
    loaded = load_thresholds(stats, 1.0).collect()
    assert [(r["stats_version"], r["cluster"], r["threshold"]) for r in loaded] == [(1, 0, 2.0)]
    reasons = {r["stats_version"]: r["reason"] for r in rejected_stats_versions(stats).collect()}
    assert set(reasons) == {2, 3} and "repeated" in reasons[2] and "invalid" in reasons[3]
    with pytest.raises(ValueError):
        version_stats(stats, 2)
    assert version_stats(stats, 2, strict=False).count() == 0


def test_higher_multiplier_never_lowers_a_threshold(spark):
    stats = version_stats(_stats(spark, [(1, i, f"{i}.0,{10 * i},{i}") for i in range(1, 20)]), 1)
    low = {r["cluster"]: r["threshold"] for r in compute_thresholds(stats, 0.5).collect()}
    high = {r["cluster"]: r["threshold"] for r in compute_thresholds(stats, 2.0).collect()}
    assert all(high[c] >= low[c] for c in low)
    assert compute_thresholds(stats, 0.0).filter(F.col("threshold").isNull()).count() == 0


def test_rejected_versions_are_reported(spark, small_dir, caplog):
    from trafficscope.plans.statistics import load_thresholds, rejected_stats_versions

    rejected = rejected_stats_versions(spark, small_dir).collect()
    kept = {r["stats_version"] for r in load_thresholds(spark, small_dir).collect()}
    assert rejected and not kept & {r["stats_version"] for r in rejected}
    assert [r.getMessage() for r in caplog.records] == [
        f"statistics version {r['stats_version']} is rejected: {r['reason']}" for r in sorted(rejected)]
