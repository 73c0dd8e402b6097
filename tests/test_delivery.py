"""Streams over tables stored as several files, in any order, with restarts; exact numbers; safe sinks."""

import os

import pytest
from pyspark.sql import functions as F

from trafficscope.operators.augment import format_records, jitter_count, jitter_rates
from trafficscope.operators.records import whole_number
from trafficscope.schema import RECORD_FIELDS, TEXT_FIELDS
from trafficscope.sinks.archive import write_chunks
from trafficscope.sinks.publish import publish
from trafficscope.sources.models import model_version
from trafficscope.sources.tables import read_table


@pytest.fixture()
def many_files(spark, small_dir, tmp_dir):
    """The small tables with the feed in three part files and the rest as it is."""
    for name in ("model_centers", "cluster_stats"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{tmp_dir}/{name}.parquet")
    read_table(spark, small_dir, "traffic_feed").repartition(3).write.parquet(f"{tmp_dir}/traffic_feed.parquet")
    return tmp_dir


def test_whole_numbers_are_exact(spark):
    cases = {"9210000000000000000": 9210000000000000000, "9223372036854775807": 2**63 - 1, "9223372036854775808": None,
             "9007199254740993.5": None, "9007199254740993": 9007199254740993, "-9223372036854775808": -(2**63),
             "2.0": 2, "2.5": None, "1e3": 1000, "1e30": None, "1.5e1": 15, "0.00000000000000000000001": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", whole_number(F.col("t")).alias("n"))
    assert {r["t"]: r["n"] for r in df.collect()} == cases


def test_jitter_of_large_numbers(spark):
    x = 900719925474099311
    df = spark.range(1).select(*(jitter_count(F.lit(x), F.lit(r)).alias(str(r)) for r in (-1, 0, 1)))
    assert tuple(df.first()) == tuple(x + (r * x) // 10 for r in (-1, 0, 1))
    record = {f: "t" if f in TEXT_FIELDS else "0" for f in RECORD_FIELDS} | {"serror_rate": "1e25"}
    row = spark.createDataFrame([(",".join(record.values()), "f", 1, 0)], "line string, file_name string, line_no int, copy int")
    assert float(jitter_rates(row, cols=["serror_rate"]).first()["serror_rate"]) == 1.0
    typed = spark.createDataFrame([tuple(record.values())], ", ".join(f"{f} string" for f in record)).withColumn("label", F.lit(None).cast("string"))
    assert format_records(typed).first()["line"].count(",") == 40


def test_no_chunk_is_empty(spark, tmp_dir):
    lines = spark.range(0, 100, 1, 4).where("id >= 50").select(F.col("id").cast("string").alias("line"))
    write_chunks(lines, f"{tmp_dir}/chunks", 20)
    sizes = [os.path.getsize(f"{tmp_dir}/chunks/{f}") for f in os.listdir(f"{tmp_dir}/chunks") if f.startswith("part-")]
    assert sizes and min(sizes) > 0
    write_chunks(lines.limit(0), f"{tmp_dir}/none")
    assert not os.path.exists(f"{tmp_dir}/none")


def test_failed_task_is_not_closed(spark, tmp_dir):
    class Failing:
        """A client whose first message fails; it notes how it ended in a file."""

        def publish(self, channel, message):
            raise OSError("no connection")

        def close(self):
            open(f"{tmp_dir}/closed", "w").close()

        def abort(self):
            open(f"{tmp_dir}/aborted", "w").close()

    rows = spark.createDataFrame([("c", "m")], "channel string, message string").coalesce(1)
    with pytest.raises(Exception, match="no connection"):
        publish(rows, Failing)
    assert os.listdir(tmp_dir) == ["aborted"]
