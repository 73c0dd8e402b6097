"""Training and test sets, and the drift of the traffic, against computations row by row."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from trafficscope.plans.drift import feature_drift_by_day, largest_share_gaps
from trafficscope.plans.evaluation import split_history_for_evaluation
from trafficscope.plans.history import read_history_records
from trafficscope.plans.scoring import parse_traffic_lines
from trafficscope.schema import FEATURE_FIELDS, RECORD_FIELDS


def archive(spark, folder, lines):
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{folder}/history_lines.parquet")
    return folder


def test_split_merges_equal_records_and_keeps_them_together(spark, odd_dir, tmp_dir):
    got = {tuple(r)[:2]: r for r in split_history_for_evaluation(spark, odd_dir, output_path=f"{tmp_dir}/sets").collect()}
    groups = defaultdict(list)
    for r in read_history_records(spark, odd_dir).where("error IS NULL").collect():
        groups[tuple(r[f] for f in RECORD_FIELDS), r.label].append((r.file_name, r.line_no))
    assert {min(lines): (label, len(lines)) for (_, label), lines in groups.items()} == {
        k: (r.label, r.n_lines) for k, r in got.items()}
    parts = defaultdict(set)
    for (record, _), lines in groups.items():
        parts[record].add(got[min(lines)].part)
    assert all(len(p) == 1 for p in parts.values())
    assert np.mean([r.part == "test" for r in got.values()]) == pytest.approx(0.2, abs=0.05)
    for part in ("train", "test"):
        written = read_history_records(spark, f"{tmp_dir}/sets/{part}").collect()
        assert {(r.file_name, r.line_no, r.label, r.error) for r in written} == {
            (*k, r.label, None) for k, r in got.items() if r.part == part}


def test_lines_added_later_move_no_record(spark, small_dir, tmp_dir):
    lines = [tuple(r) for r in spark.read.parquet(f"{small_dir}/history_lines.parquet").select("file_name", "line_no", "line").collect()]
    few = archive(spark, f"{tmp_dir}/few", lines[:200])
    part = {(r.file_name, r.line_no): r.part for r in split_history_for_evaluation(spark, few).collect()}
    many = archive(spark, f"{tmp_dir}/many", lines)
    later = {(r.file_name, r.line_no): r.part for r in split_history_for_evaluation(spark, many).collect()}
    assert part.items() & later.items() and all(later.get(k, p) == p for k, p in part.items())


def test_numbers_count_by_value_and_labels_do_not_separate_a_record(spark, tmp_dir):
    record = "0,tcp,http,SF," + ",".join(["0"] * 37)
    same = "0.0,tcp,http,SF," + ",".join(["-0", *["0.00"] * 36])
    data = archive(spark, tmp_dir, [("b", 1, record), ("a", 9, same + ",normal."), ("a", 10, record + ",normal."),
                                    ("a", 2, record.replace("SF", "sf")), ("a", 3, "damaged")])
    rows = {tuple(r)[:2]: r for r in split_history_for_evaluation(spark, data).collect()}
    assert {k: (r.label, r.n_lines) for k, r in rows.items()} == {
        ("b", 1): (None, 1), ("a", 9): ("normal.", 2), ("a", 2): (None, 1)}
    assert rows["b", 1].part == rows["a", 9].part


def gap(ours, others):
    """Largest difference of two cumulative shares over all values."""
    values = np.union1d(ours, others)
    shares = [np.searchsorted(np.sort(side), values, "right") / len(side) for side in (ours, others)]
    return np.abs(shares[0] - shares[1]).max()


def test_drift_equals_direct_comparison(spark, odd_dir):
    old = np.array([[r[f] for f in FEATURE_FIELDS] for r in read_history_records(spark, odd_dir).where("error IS NULL").collect()], float)
    days = {(r.topic, r.partition, r.offset): r.timestamp.date() for r in spark.read.parquet(f"{odd_dir}/traffic_feed.parquet").select(
        "topic", "partition", "offset", "timestamp").collect()}
    new = defaultdict(list)
    for r in parse_traffic_lines(spark, odd_dir).where("error IS NULL").collect():
        new[days[r.topic, r.partition, r.offset]].append([r[f] for f in FEATURE_FIELDS])
    want = {(day, f): (len(rows), gap(np.array(rows, float)[:, i], old[:, i]))
            for day, rows in new.items() for i, f in enumerate(FEATURE_FIELDS)}
    got = {(r.day, r.feature): (r.n, r.drift) for r in feature_drift_by_day(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)


def test_gaps_of_far_spread_values(spark):
    draw, day = random.Random(5), dt.date(2026, 3, 2)
    ours = [draw.choice([-1, 1]) * 10 ** draw.uniform(-20, 18) for _ in range(300)]
    for others, exact in ((ours * 3, 0.0), ([max(ours) * 2] * 7, 1.0), ([min(ours) - 1e18] * 7, 1.0),
                          (ours[:100] + [0.0] * 50, None), ([], "none")):
        rows = [(day, 0, x) for x in ours] + [(None, 0, x) for x in others]
        counts = spark.createDataFrame(rows, "day date, position int, x double").groupBy("day", "position", "x").count()
        totals = spark.createDataFrame([(day, len(ours), len(others))], "of_day date, n_day long, n_reference long")
        (row,) = largest_share_gaps(counts.withColumnRenamed("count", "n"), totals).collect()
        want = None if exact == "none" else gap(np.array(ours), np.array(others)) if exact is None else exact
        assert row.n == 300 and row.drift == (pytest.approx(want, abs=1e-12) if exact is None else want)


def test_drift_without_archive_is_unknown(spark, small_dir, tmp_dir):
    archive(spark, tmp_dir, [("a", 1, "damaged")])
    spark.read.parquet(f"{small_dir}/traffic_feed.parquet").limit(50).write.parquet(f"{tmp_dir}/traffic_feed.parquet")
    rows = feature_drift_by_day(spark, tmp_dir).collect()
    assert rows and all(r.drift is None and r.n > 0 for r in rows)
