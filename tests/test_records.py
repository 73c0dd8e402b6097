from pyspark.sql import functions as F

from trafficscope.operators.records import parse_records, valid_records

GOOD = ("2,tcp,http,SF,300,4200,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,6,6,0.00,0.00,0.00,0.00,1.00,"
        "0.00,0.00,20,20,1.00,0.00,0.05,0.00,0.00,0.00,0.00,0.00")


def _fields(line):
    return line.split(",")


def _with(i, text):
    f = _fields(GOOD)
    f[i] = text
    return ",".join(f)


CASES = [
    (GOOD, None),
    (GOOD + "\n", None),
    (GOOD + "\r\n", None),
    (GOOD + " \t\n", None),
    (GOOD + ",normal.", None),
    ("", "empty"),
    ("\n", "empty"),
    (",".join(_fields(GOOD)[:40]), "field_count"),
    (GOOD + ",normal.,extra", "field_count"),
    (GOOD + ",", "empty_label"),
    (_with(1, ""), "empty_tag"),
    (_with(2, ""), "empty_tag"),
    (_with(4, ""), "not_a_number"),
    (_with(4, "abc"), "not_a_number"),
    (_with(4, "NaN"), "not_a_number"),
    (_with(4, "Infinity"), "not_a_number"),
    (_with(4, "-1e400"), "not_a_number"),
    (_with(4, " 12"), "not_a_number"),
    (_with(4, "0x1F"), "not_a_number"),
    (_with(24, "0.84.5"), "not_a_number"),
    (_with(0, "2.5"), "not_whole"),
    (_with(0, "2.0"), None),
    (_with(4, "1e3"), None),
    (_with(24, "0.5"), None),
    (_with(1, "TCP"), None),
    (_with(2, "ｈｔｔｐ"), None),
]


def test_error_codes(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "id int, value string")
    got = {r["id"]: r["error"] for r in parse_records(df).collect()}
    for i, (line, expected) in enumerate(CASES):
        assert got[i] == expected, (line, got[i], expected)


def test_invalid_utf8_is_encoding_error(spark):
    df = spark.createDataFrame([(bytearray(GOOD.encode()[:10] + b"\xff" + GOOD.encode()[10:]),),
                                (bytearray(GOOD.encode()),)], "value binary")
    assert [r["error"] for r in parse_records(df).collect()] == ["encoding", None]


def test_valid_fields_and_types(spark):
    df = spark.createDataFrame([(_with(0, "2.0") + ",smurf.",)], "value string")
    row = parse_records(df).collect()[0]
    assert row["duration"] == 2 and isinstance(row["duration"], int)
    assert row["protocol_type"] == "tcp" and row["service"] == "http" and row["flag"] == "SF"
    assert row["src_bytes"] == 300 and row["dst_host_count"] == 20
    assert row["same_srv_rate"] == 1.0 and row["dst_host_same_src_port_rate"] == 0.05
    assert row["label"] == "smurf." and row["error"] is None


def test_invalid_rows_have_null_fields(spark):
    df = spark.createDataFrame([(_with(4, "abc"),)], "value string")
    row = parse_records(df).collect()[0]
    assert row["error"] == "not_a_number" and row["duration"] is None and row["protocol_type"] is None


def test_valid_records_features_in_order(spark):
    df = spark.createDataFrame([(1, GOOD), (2, "junk")], "id int, value string")
    rows = valid_records(df).collect()
    assert [r["id"] for r in rows] == [1]
    f = rows[0]["features"]
    assert len(f) == 38
    assert f[0] == 2.0 and f[1] == 300.0 and f[2] == 4200.0 and f[-1] == 0.0
    assert rows[0]["protocol_type"] == "tcp"


def test_parse_keeps_other_columns_and_counts(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "id int, value string")
    out = parse_records(df)
    assert "id" in out.columns and out.count() == len(CASES)
    assert out.filter(F.col("error").isNull()).count() == sum(1 for _, e in CASES if e is None)


def test_common_and_unusual_numbers_give_the_same_values(spark):
    lines = [_with(4, "181"), _with(4, "+181"), _with(4, "181.0"), _with(4, "1.81e2"), _with(4, "0" * 20 + "181"), _with(4, "181.5")]
    df = spark.createDataFrame(list(enumerate(lines)), "id int, value string")
    got = {r["id"]: (r["features"][1], len(r["features"])) for r in valid_records(df, "value").collect()}
    assert got == {i: (181.0, 38) for i in range(5)}
