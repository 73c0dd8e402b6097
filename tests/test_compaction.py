"""Merging archive batches: nothing lost or doubled, also after a merge that broke off."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from trafficscope.sinks import compaction
from trafficscope.sinks.archive import archive_results
from trafficscope.sinks.compaction import merge_batches, read_merged

SCORED = "topic string, partition int, offset long, timestamp timestamp, protocol_type string, service string, verdict string"


def verdicts(offsets, day=2):
    return [("t", 0, i, dt.datetime(2026, 3, day, 23, 59, i % 60), "tcp", "http" if i % 2 else " HTTP", "normal") for i in offsets]


def add_batch(spark, folder, number, rows):
    archive_results(spark.createDataFrame(rows, SCORED), folder, number)


def merged(spark, path):
    return sorted((r.offset, r.day.day, r.service) for r in read_merged(spark, path).collect())


def expected(*rows):
    return sorted({(r[2], r[3].day, r[5]) for part in rows for r in part})


def merge_files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(f"{path}/rows") for f in names if f.endswith(".parquet"))


def test_batches_join_their_day(spark, tmp_dir):
    batches, path = f"{tmp_dir}/batches", f"{tmp_dir}/merged"
    first, copies, other_day = verdicts(range(40)), verdicts(range(20, 60)), verdicts(range(100, 105), day=3)
    for i, rows in enumerate((first, copies, other_day)):
        add_batch(spark, batches, i, rows)
    assert {r.batch for r in merge_batches(spark, batches, path).collect()} == {"0", "1", "2"}
    assert merged(spark, path) == expected(first, copies, other_day)
    files = merge_files(path)
    assert len(files) == 2
    merge_batches(spark, batches, path)
    assert merge_files(path) == files
    later = verdicts(range(55, 70))
    add_batch(spark, batches, 3, later)
    assert {r.batch for r in merge_batches(spark, batches, path).collect()} == {"0", "1", "2", "3"}
    assert merged(spark, path) == expected(first, copies, other_day, later)
    assert len(merge_files(path)) == len(files) + 1  # the other day was not written again


def test_a_merge_that_breaks_off_changes_nothing(spark, tmp_dir, monkeypatch):
    batches, path = f"{tmp_dir}/batches", f"{tmp_dir}/merged"
    add_batch(spark, batches, 0, verdicts(range(10)))
    merge_batches(spark, batches, path)
    add_batch(spark, batches, 1, verdicts(range(5, 30)))
    write = DataFrameWriter.parquet
    for step in ("/rows/", "/merges"):
        def fail(self, target, *args, **kwargs):
            if step in target and target.startswith(path):
                raise OSError("storage is gone")
            return write(self, target, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", fail)
        with pytest.raises(OSError):
            merge_batches(spark, batches, path)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        assert merged(spark, path) == expected(verdicts(range(10)))
    merge_batches(spark, batches, path)
    assert merged(spark, path) == expected(verdicts(range(30)))


def test_files_have_bounded_size(spark, tmp_dir):
    batches, path = f"{tmp_dir}/batches", f"{tmp_dir}/merged"
    add_batch(spark, batches, 0, verdicts(range(500)))
    merge_batches(spark, batches, path, max_rows=100)
    assert merged(spark, path) == expected(verdicts(range(500)))
    assert all(spark.read.parquet(f).count() <= 100 for f in merge_files(path))
    assert 5 <= len(merge_files(path)) <= 12


def test_a_task_writes_no_more_than_its_share_of_a_large_file(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(compaction, "TASK_ROWS", 100)
    batches, path = f"{tmp_dir}/batches", f"{tmp_dir}/merged"
    rows = verdicts(range(500)) + verdicts(range(500, 550), day=3)
    add_batch(spark, batches, 0, rows)
    merge_batches(spark, batches, path)
    assert merged(spark, path) == expected(rows)
    assert max(spark.read.parquet(f).count() for f in merge_files(path)) <= 150
    assert 5 <= len(merge_files(path)) <= 8
