"""Attack names on messages whose own label is known, and the laws that predictions keep."""

from pyspark.sql import functions as F

from trafficscope.plans.attacks import name_attacks
from trafficscope.plans.scoring import parse_traffic_lines

KEY = ["topic", "partition", "offset"]


def test_names_agree_with_the_messages_own_labels(spark, data_root):
    rows = name_attacks(spark, f"{data_root}/sf0.01").collect()
    known = {r.predicted_label for r in rows}
    judged = [(r.label, r.predicted_label) for r in rows if r.label in known]
    attacks, normal = [p for l, p in judged if l != "normal."], [p for l, p in judged if l == "normal."]
    assert len(judged) > 1_000 and sum(l == p for l, p in judged) >= 0.95 * len(judged)
    assert sum(p == "normal." for p in attacks) <= 0.01 * len(attacks)
    assert sum(p != "normal." for p in normal) <= 0.01 * len(normal)


def test_order_and_own_labels_do_not_matter(spark, small_dir, tmp_dir):
    rows = name_attacks(spark, small_dir).collect()
    assert {tuple(r)[:3] for r in rows} == {tuple(r) for r in parse_traffic_lines(spark, small_dir).where("error IS NULL").select(KEY).collect()}
    (spark.read.parquet(f"{small_dir}/history_lines.parquet").orderBy(F.desc("line")).repartition(7)
     .write.parquet(f"{tmp_dir}/history_lines.parquet"))
    bare = F.regexp_replace(F.col("value").cast("string"), r",[a-z_]+\.\s*$", "").cast("binary")
    (spark.read.parquet(f"{small_dir}/traffic_feed.parquet").orderBy(F.desc("offset")).withColumn("value", bare)
     .write.parquet(f"{tmp_dir}/traffic_feed.parquet"))
    again = {tuple(r)[:3]: r.predicted_label for r in name_attacks(spark, tmp_dir).collect()}
    assert again == {tuple(r)[:3]: r.predicted_label for r in rows}


def test_without_labels_there_are_no_names(spark, small_dir, tmp_dir):
    traffic = spark.read.parquet(f"{small_dir}/traffic_feed.parquet").limit(30)
    record = "0,tcp,http,SF," + ",".join(["0"] * 37)
    for folder, lines, want in (("none", [record, record + ",0"], {None}), ("one", [record + ",smurf."], {"smurf."})):
        traffic.write.parquet(f"{tmp_dir}/{folder}/traffic_feed.parquet")
        spark.createDataFrame([("a", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string").write.parquet(
            f"{tmp_dir}/{folder}/history_lines.parquet")
        assert {r.predicted_label for r in name_attacks(spark, f"{tmp_dir}/{folder}").collect()} == want
