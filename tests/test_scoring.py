import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trafficscope.plans import scoring, scoring_sql

KEY = ["topic", "partition", "offset"]


def _duck(data_dir, sql, tables=("traffic_feed", "model_centers", "cluster_stats")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).df()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_score_traffic_batch_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = scoring.score_traffic_batch(spark, data_dir).toPandas()
    want = _duck(data_dir, scoring_sql.SCORE_TRAFFIC_BATCH_SQL)
    assert len(got) == len(want) and not got.duplicated(KEY).any()
    m = want.merge(got, on=KEY, suffixes=("_w", "_g"))
    assert len(m) == len(want)
    for c in ["cluster", "verdict", "channel", "message", "protocol_type", "service"]:
        assert (m[f"{c}_w"] == m[f"{c}_g"]).all(), c
    assert np.allclose(m.distance_w, m.distance_g, rtol=1e-9, atol=1e-9)
    assert (m.threshold_w.isna() == m.threshold_g.isna()).all()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parse_errors_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = scoring.parse_traffic_lines(spark, data_dir).select(*KEY, "error").toPandas()
    want = _duck(data_dir, scoring_sql.PARSE_TRAFFIC_LINES_SQL, ("traffic_feed",))
    m = want.merge(got, on=KEY, how="outer", suffixes=("_w", "_g"), indicator=True)
    assert (m._merge == "both").all()
    assert (m.error_w.fillna("-") == m.error_g.fillna("-")).all()


def test_larger_multiplier_never_adds_anomalies(spark, small_dir):
    low = scoring.score_traffic_batch(spark, small_dir, multiplier=0.0)
    high = scoring.score_traffic_batch(spark, small_dir, multiplier=2.0)
    j = low.select(*KEY, F.col("verdict").alias("v0")).join(high.select(*KEY, F.col("verdict").alias("v2")), KEY)
    assert j.filter((F.col("v0") == "normal") & (F.col("v2") == "anomalous")).count() == 0


def test_valid_plus_rejected_cover_all_messages(spark, small_dir):
    parsed = scoring.parse_traffic_lines(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/traffic_feed.parquet").filter("value is not null")
    assert parsed.count() == raw.select(*KEY).distinct().count()
    assert scoring.score_traffic_batch(spark, small_dir).count() == parsed.filter("error is null").count()


def test_scoring_plan_has_one_shuffle_and_no_row_udf(spark, small_dir):
    df = scoring.score_traffic_batch(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan
    main_branch = plan.split("BroadcastExchange")[0]
    assert main_branch.count("Exchange hashpartitioning") <= 1
    assert "Filter" in text


def test_entry_columns(spark, small_dir):
    df = scoring.score_traffic_batch(spark, small_dir)
    assert df.columns == ["topic", "partition", "offset", "protocol_type", "service", "cluster", "distance",
                          "threshold", "verdict", "channel", "message"]
    pdf = df.toPandas()
    assert (pdf.channel == pdf.protocol_type + "." + pdf.service).all()
    assert (pdf.message == pdf.protocol_type + "," + pdf.service + "," + pdf.verdict).all()
    assert pd.api.types.is_float_dtype(pdf.distance) and (pdf.distance >= 0).all()
