import hashlib

import numpy as np
import pandas as pd
import pytest

from trafficscope.plans import augmentation, history, models
from trafficscope.schema import COUNT_FIELDS, FEATURE_FIELDS, FIELD_INDEX, RATE_FIELDS


@pytest.fixture(scope="module")
def lines(small_dir):
    raw = pd.read_parquet(f"{small_dir}/history_lines.parquet")
    return raw.drop_duplicates(["file_name", "line_no"])


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return history.read_history_records(spark, small_dir).toPandas()


def test_history_records(records, lines):
    assert len(records) == len(lines)
    valid = records[records.error.isna()]
    assert valid.protocol_type.notna().all() and len(valid) > 0.9 * len(records)


def test_feature_summary(spark, small_dir, records):
    got = history.feature_summary(spark, small_dir).toPandas().set_index("position").sort_index()
    valid = records[records.error.isna()]
    assert list(got.feature) == FEATURE_FIELDS
    for i, name in enumerate(FEATURE_FIELDS):
        x = valid[name].astype(float)
        assert got.loc[i, "n"] == len(x)
        assert np.isclose(got.loc[i, "mean"], x.mean()) and np.isclose(got.loc[i, "stddev"], x.std(ddof=0))
        assert got.loc[i, "min"] == x.min() and got.loc[i, "max"] == x.max()


def test_duplicates_and_label_mix(spark, small_dir, lines, records):
    d = history.duplicate_history_records(spark, small_dir).toPandas().set_index("line")
    want = lines.line.str.replace(r"\s+$", "", regex=True).value_counts()
    want = want[want >= 2]
    assert len(d) == len(want) and (d.loc[want.index, "n_lines"].values == want.values).all()
    mix = history.history_label_mix_by_service(spark, small_dir).toPandas()
    assert mix.n.sum() == records.error.isna().sum()


def test_evaluation_reports(spark, small_dir):
    scored = history.score_history_records(spark, small_dir).toPandas()
    lab = scored[scored.label.notna()]
    cm = history.label_confusion_matrix(spark, small_dir).toPandas()
    assert len(cm) == 4 and cm.n.sum() == len(lab)
    attack = lab.label != "normal."
    anomalous = lab.verdict == "anomalous"
    got = cm.set_index(["actual", "verdict"]).n
    assert got[("attack", "anomalous")] == (attack & anomalous).sum()
    assert got[("normal", "normal")] == (~attack & ~anomalous).sum()
    pr = history.multiplier_precision_recall(spark, small_dir).toPandas().set_index("multiplier")
    assert pr.loc[0.0, "tp"] == (attack & anomalous).sum() and pr.loc[0.0, "fp"] == (~attack & anomalous).sum()
    assert list(pr.tp + pr.fp) == sorted(pr.tp + pr.fp, reverse=True)
    rates = history.detection_rate_by_attack_label(spark, small_dir).toPandas().set_index("label")
    for label, grp in lab.groupby("label"):
        assert rates.loc[label, "n"] == len(grp)
        assert rates.loc[label, "n_anomalous"] == (grp.verdict == "anomalous").sum()
    purity = history.cluster_label_purity(spark, small_dir).toPandas().set_index("cluster")
    for cluster, grp in lab.groupby("cluster"):
        vc = grp.label.value_counts()
        top = sorted(vc[vc == vc.max()].index)[0]
        assert purity.loc[cluster, "top_label"] == top and purity.loc[cluster, "n"] == len(grp)
    stats = history.build_cluster_stats(spark, small_dir).toPandas().set_index("cluster").sort_index()
    g = scored.groupby("cluster").distance
    assert np.allclose(stats.mean_distance, g.mean()) and np.allclose(stats.stddev_distance, g.std(ddof=0))


def _centers(small_dir, version):
    m = pd.read_parquet(f"{small_dir}/model_centers.parquet")
    m = m[m.model_version == version].sort_values("cluster")
    return m.cluster.values, np.vstack(m.center.values), m.weight.values


def test_model_reports(spark, small_dir):
    latest = models.latest_complete_model(spark, small_dir).toPandas()
    assert set(latest.model_version) == {3} and len(latest) == 100
    assert set(models.latest_complete_model(spark, small_dir, below=3).toPandas().model_version) == {2}
    drift = models.model_drift_between_versions(spark, small_dir).toPandas()
    _, c2, w2 = _centers(small_dir, 2)
    _, c3, w3 = _centers(small_dir, 3)
    d3 = drift[drift.model_version == 3].sort_values("cluster")
    assert np.allclose(d3["shift"], np.sqrt(((c3 - c2) ** 2).sum(axis=1))) and np.allclose(d3.weight_change, w3 - w2)
    sep = models.centroid_separation(spark, small_dir).toPandas()
    assert len(sep) == 100 * 99 // 2
    row = sep[(sep.cluster_a == 4) & (sep.cluster_b == 17)].iloc[0]
    assert np.isclose(row.distance, np.linalg.norm(c3[4] - c3[17]))


def _nearest(X, C):
    d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_model_cost_brute_force(spark, small_dir):
    cost = models.model_cost_per_version(spark, small_dir).toPandas().set_index("model_version")
    recs = history.valid_history_records(spark, small_dir).toPandas()
    X = np.vstack(recs.features.values)
    _, C, _ = _centers(small_dir, 3)
    _, sq = _nearest(X, C)
    assert cost.loc[3, "n"] == len(X) and np.isclose(cost.loc[3, "cost"], sq.sum())
    assert 4 not in cost.index


def test_fit_history_model_brute_force(spark, small_dir):
    got = models.fit_history_model(spark, small_dir).toPandas().sort_values("cluster")
    recs = history.valid_history_records(spark, small_dir).toPandas()
    X = np.vstack(recs.features.values)
    _, C, _ = _centers(small_dir, 0)
    j, _ = _nearest(X, C)
    w = np.array([(j == k).sum() for k in range(100)], float)
    c = np.array([X[j == k].sum(axis=0) / w[k] if w[k] else C[k] for k in range(100)])
    if w.min() < 1e-8 * w.max():
        light, heavy = int(np.argmin(w)), int(np.argmax(w))
        mean = (w[light] + w[heavy]) / 2
        p = 1e-14 * np.maximum(np.abs(c[heavy]), 1)
        c[light], c[heavy] = c[heavy] - p, c[heavy] + p
        w[light] = w[heavy] = mean
    assert np.allclose(got.weight.values, w) and np.allclose(np.vstack(got.center.values), c)


def _draw(seed, file_name, line_no, copy, i):
    h = hashlib.md5(f"{seed}:{file_name}:{line_no}:{copy}:{i}".encode()).hexdigest()[:8]
    return int(h, 16) % 3 - 1


def test_augmentation_brute_force(spark, small_dir):
    counts = augmentation.jitter_count_fields(spark, small_dir).toPandas()
    rates = augmentation.jitter_rate_fields(spark, small_dir).toPandas()
    reps = augmentation.replicate_records(spark, small_dir).toPandas()
    assert len(counts) == len(rates) == len(reps) and set(reps["copy"]) == {0, 1, 2}
    sample = reps.sample(40, random_state=1)
    c = counts.set_index(["file_name", "line_no", "copy"])
    r = rates.set_index(["file_name", "line_no", "copy"])
    from decimal import Decimal
    for _, row in sample.iterrows():
        fields = row.line.split(",")
        k = (row.file_name, row.line_no, row["copy"])
        for f in COUNT_FIELDS:
            x = int(float(fields[FIELD_INDEX[f]]))
            step = _draw(42, *k, FIELD_INDEX[f])
            assert c.loc[k, f] == max(0, x + (step * x) // 10)
        for f in RATE_FIELDS:
            x = Decimal(fields[FIELD_INDEX[f]])
            step = _draw(42, *k, FIELD_INDEX[f])
            want = min(Decimal(1), max(Decimal(0), x + Decimal("0.01") * step)).quantize(Decimal("0.01"))
            assert r.loc[k, f] == want
    aug = augmentation.augment_history(spark, small_dir).toPandas()
    assert len(aug) == len(reps) and not aug.line.str.contains(r"\.\d{3}").any()
    assert augmentation.replicate_records(spark, small_dir, factor=0).count() == 0
    formatted = augmentation.format_record_lines(spark, small_dir).toPandas()
    assert len(formatted) == len(reps) // 3
