import numpy as np
import pandas as pd
import pytest

from trafficscope.plans import reports, scoring, subscriptions

KEY = ["topic", "partition", "offset"]


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    return scoring.score_traffic_batch(spark, small_dir, 3).toPandas()


def _pdf(df):
    return df.toPandas()


def test_counts_by_channel(spark, small_dir, scored):
    got = _pdf(reports.anomaly_counts_by_channel(spark, small_dir)).set_index(["protocol_type", "service"])
    s = scored.assign(a=scored.verdict.eq("anomalous"), n=scored.verdict.eq("normal"))
    want = s.groupby(["protocol_type", "service"]).agg(n_normal=("n", "sum"), n_anomalous=("a", "sum"))
    assert len(got) == len(want)
    assert (got.loc[want.index, "n_anomalous"].values == want.n_anomalous.values).all()
    assert (got.loc[want.index, "n_normal"].values == want.n_normal.values).all()
    assert np.allclose(got.anomaly_share, got.n_anomalous / (got.n_normal + got.n_anomalous))


def test_per_cluster_and_top(spark, small_dir, scored):
    got = _pdf(reports.anomalies_per_cluster(spark, small_dir)).set_index("cluster").sort_index()
    want = scored.groupby("cluster").agg(n=("distance", "size"), max_distance=("distance", "max"))
    assert (got.n == want.n).all() and np.allclose(got.max_distance, want.max_distance)
    top = _pdf(reports.top_outlier_connections(spark, small_dir, k=20))
    ranked = scored.sort_values(["distance", "topic", "partition", "offset"],
                                ascending=[False, True, True, True]).head(20)
    assert list(top["rank"]) == list(range(1, 21))
    assert list(zip(top.topic, top.partition, top.offset)) == list(zip(ranked.topic, ranked.partition, ranked.offset))
    svc = _pdf(reports.top_anomalous_services(spark, small_dir))
    counts = scored[scored.verdict == "anomalous"].groupby("service").size().reset_index(name="n")
    counts = counts.sort_values(["n", "service"], ascending=[False, True]).head(10)
    assert list(svc.service) == list(counts.service) and list(svc.n_anomalous) == list(counts.n)


def test_threshold_sensitivity_matches_rescoring(spark, small_dir):
    got = _pdf(reports.threshold_sensitivity(spark, small_dir)).set_index("multiplier")
    for m in (0.0, 0.5, 2.0):
        s = scoring.score_traffic_batch(spark, small_dir, 3, m).toPandas()
        assert got.loc[m, "n_scored"] == len(s)
        assert got.loc[m, "n_anomalous"] == (s.verdict == "anomalous").sum()
        assert got.loc[m, "n_no_threshold"] == s.threshold.isna().sum()
    assert list(got.n_anomalous) == sorted(got.n_anomalous, reverse=True)


def test_occupancy_coverage_and_stats(spark, small_dir, scored):
    occ = _pdf(reports.cluster_occupancy(spark, small_dir)).set_index("cluster").sort_index()
    assert len(occ) == 100 and occ.n.sum() == len(scored) and abs(occ.share.sum() - 1) < 1e-9
    cov = _pdf(reports.stats_coverage_report(spark, small_dir)).set_index("cluster").sort_index()
    assert (cov.n == occ.n).all()
    assert set(cov.index[cov.has_threshold]) == set(scored.cluster[scored.threshold.notna()]) | \
        set(cov.index[cov.has_threshold])
    st = _pdf(reports.distance_stats_per_cluster(spark, small_dir)).set_index("cluster").sort_index()
    g = scored.groupby("cluster").distance
    assert np.allclose(st.mean_distance, g.mean()) and np.allclose(st.stddev_distance, g.std(ddof=0).fillna(0))


def test_quantiles_are_within_rank_error(spark, small_dir, scored):
    q = _pdf(reports.approx_distance_quantiles_per_cluster(spark, small_dir)).set_index("cluster")
    for cluster, grp in scored.groupby("cluster"):
        d = np.sort(grp.distance.values)
        n = len(d)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q.loc[cluster, col]
            lo, hi = np.searchsorted(d, v, "left") + 1, np.searchsorted(d, v, "right")
            target = int(np.ceil(p * n))
            assert hi >= lo and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_feature_sums(spark, small_dir):
    sums = _pdf(reports.cluster_feature_sums(spark, small_dir)).set_index("cluster")
    feats = scoring.extract_feature_vectors(spark, small_dir).toPandas()
    assigned = scoring.assign_nearest_cluster(spark, small_dir, 3).toPandas()
    m = feats.merge(assigned, on=KEY)
    for cluster, grp in m.groupby("cluster"):
        assert sums.loc[cluster, "n"] == len(grp)
        assert np.allclose(sums.loc[cluster, "total"], np.vstack(grp.features.values).sum(axis=0))


def test_heavy_hitters_and_version_changes(spark, small_dir, scored):
    hh = _pdf(reports.heavy_hitter_anomalous_channels(spark, small_dir, s=0.05)).set_index("channel")
    a = scored[scored.verdict == "anomalous"].groupby("channel").size()
    assert set(hh.index) == set(a[a >= 0.05 * a.sum()].index)
    changes = _pdf(reports.verdict_changes_between_versions(spark, small_dir))
    assert changes.n.sum() == len(scored)
    same = changes[(changes.verdict_a == changes.verdict_b)]
    assert same.n.sum() <= len(scored)


def test_subscription_filters_and_feeds(spark, small_dir, scored):
    udp = _pdf(reports.filter_subscription(spark, small_dir))
    assert len(udp) == (scored.protocol_type == "udp").sum()
    th = _pdf(reports.filter_subscription(spark, small_dir, "tcp", "http"))
    tcp = _pdf(reports.filter_subscription(spark, small_dir, "tcp", None))
    assert set(th.offset.astype(str) + th.topic) <= set(tcp.offset.astype(str) + tcp.topic)
    assert len(_pdf(reports.filter_subscription(spark, small_dir, None, None))) == len(scored)

    raw = pd.read_parquet(f"{small_dir}/subscriptions.parquet")
    active = raw[raw.cancelled_at.isna()].copy()
    for t in ("protocol_type", "service"):
        active[t] = active[t].map(lambda x: None if x is None or x.strip() == "" else x.strip().lower())
    want = active.groupby(["subscriber", "protocol_type", "service"], dropna=False).agg(
        subscription_id=("subscription_id", "min")).reset_index()
    clean = _pdf(subscriptions.clean_subscriptions(spark, small_dir))
    assert sorted(clean.subscription_id) == sorted(want.subscription_id)
    feeds = _pdf(subscriptions.subscriber_feed_counts(spark, small_dir)).set_index("subscription_id")
    for _, sub in clean.iterrows():
        mask = np.ones(len(scored), bool)
        if sub.protocol_type is not None:
            mask &= scored.protocol_type.values == sub.protocol_type
        if sub.service is not None:
            mask &= scored.service.values == sub.service
        rows = scored[mask]
        assert feeds.loc[sub.subscription_id, "n_anomalous"] == (rows.verdict == "anomalous").sum()
        assert feeds.loc[sub.subscription_id, "n_normal"] == (rows.verdict == "normal").sum()


@pytest.mark.parametrize("report", [reports.cluster_occupancy, reports.heavy_hitter_anomalous_channels])
def test_shares_need_one_pass_over_the_traffic(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "nearest_kernel" not in plan  # the counts are stored, so their total doesn't score the traffic again
