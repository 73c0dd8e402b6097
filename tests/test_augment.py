import hashlib
import os

import pytest
from pyspark.sql import functions as F

from trafficscope.functions.draws import draw_key, unit_step
from trafficscope.operators.augment import format_records, jitter_count, jitter_rate, replicate
from trafficscope.operators.records import parse_records
from trafficscope.sinks.archive import write_chunks


@pytest.mark.parametrize("x,expected", [(0, [0, 0, 0]), (1, [0, 1, 1]), (15, [13, 15, 16]), (100, [90, 100, 110])])
def test_count_jitter_table(spark, x, expected):
    df = spark.createDataFrame([(x, r) for r in (-1, 0, 1)], "x bigint, r int")
    got = [row[0] for row in df.select(jitter_count(F.col("x"), F.col("r"))).collect()]
    assert got == expected


@pytest.mark.parametrize("x,expected", [("0.00", ["0.00", "0.00", "0.01"]), ("0.50", ["0.49", "0.50", "0.51"]),
                                        ("1.00", ["0.99", "1.00", "1.00"]), ("1", ["0.99", "1.00", "1.00"]),
                                        ("0.5", ["0.49", "0.50", "0.51"])])
def test_rate_jitter_table(spark, x, expected):
    df = spark.createDataFrame([(x, r) for r in (-1, 0, 1)], "x string, r int")
    got = [str(row[0]) for row in df.select(jitter_rate(F.col("x").cast("decimal(38,18)"), F.col("r"))).collect()]
    assert got == expected


def test_draw_matches_md5_of_key_text(spark):
    df = spark.createDataFrame([("f.txt", 5, 2)], "file_name string, line_no bigint, copy int")
    key = draw_key(42, F.col("file_name"), F.col("line_no"), F.col("copy"), 7)
    row = df.select(key.alias("k"), unit_step(key).alias("r")).collect()[0]
    assert row["k"] == "42:f.txt:5:2:7"
    expected = int(hashlib.md5(b"42:f.txt:5:2:7").hexdigest()[:8], 16) % 3 - 1
    assert row["r"] == expected


def test_replicate_factor(spark):
    df = spark.range(4)
    assert replicate(df, 0).count() == 0
    assert replicate(df, 1).count() == 4
    got = sorted(r["copy"] for r in replicate(df, 3).filter(F.col("id") == 2).collect())
    assert got == [0, 1, 2]


def test_format_round_trips(spark):
    line = ("2.0,tcp,http,SF,300,4200,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,6,6,0,1,0.5,0.00,1.00,"
            "0.00,0.00,20,20,1.00,0.00,0.05,0.00,0.00,0.00,0.00,0.00,normal.")
    parsed = parse_records(spark.createDataFrame([(line,)], "line string"), "line")
    out = format_records(parsed, "formatted", line_col="line").collect()[0]["formatted"]
    assert out.startswith("2,tcp,http,SF,300,4200,") and ",0.00,1.00,0.50,0.00,1.00," in out
    assert out.endswith(",normal.")
    again = parse_records(spark.createDataFrame([(out,)], "line string"), "line").collect()[0]
    first = parsed.collect()[0]
    assert again.asDict() | {"line": None} == first.asDict() | {"line": None}


def test_chunks_are_bounded_and_complete(spark, tmp_dir):
    df = spark.createDataFrame([(f"line {i}",) for i in range(25)], "line string").coalesce(1)
    path = os.path.join(tmp_dir, "chunks")
    write_chunks(df, path, 10)
    sizes = sorted(sum(1 for _ in open(os.path.join(path, f))) for f in os.listdir(path) if f.startswith("part-"))
    assert sizes == [5, 10, 10]
    assert sorted(r[0] for r in spark.read.text(path).collect()) == sorted(f"line {i}" for i in range(25))
