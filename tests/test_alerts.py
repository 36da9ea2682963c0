"""Explanations of alerts, and the live monitor, agree with the batch scores."""

import pytest
from txguard.plans import alerts
from txguard.plans.monitoring import score_drift_by_type
from txguard.plans.scoring import score_request_batch
from txguard.plans.training import deployed_bundle
from txguard.sources import tables
from txguard.streaming.monitor import monitor_request_stream, read_monitor, start_monitor


@pytest.fixture(scope="module")
def bundle(spark, tiny):
    return deployed_bundle(spark, tiny)


@pytest.fixture(scope="module")
def scored(spark, tiny, bundle):
    return score_request_batch(spark, tiny).toPandas()


def test_each_alert_has_its_three_strongest_reasons(spark, tiny, bundle, scored):
    got = alerts.explain_alerts(spark, tiny).toPandas()
    fraud = scored[scored.is_fraud == 1].set_index(["request_id", "position"])
    assert len(got) == 3 * len(fraud) > 0
    for key, rows in got.groupby(["request_id", "position"]):
        assert sorted(rows.reason_no) == [1, 2, 3]
        assert set(rows.fraud_probability) == {fraud.loc[key].fraud_probability} and set(rows.risk_level) == {fraud.loc[key].risk_level}


def test_monitor_counts_each_request_in_its_own_hour(spark, tiny, bundle, scored, tmp_path):
    requests = tables.score_requests(spark, tiny).toPandas()
    source, out = tmp_path / "log", str(tmp_path / "out")
    source.mkdir()
    half = requests.sort_values("request_id", ascending=False)[: len(requests) // 2]  # later requests arrive first
    half.to_parquet(source / "delivery-1.parquet", coerce_timestamps="us")
    start_monitor(spark, str(source), out, bundle).awaitTermination()
    part = read_monitor(spark, out).toPandas()
    start_monitor(spark, str(source), out, bundle).awaitTermination()  # nothing new
    assert read_monitor(spark, out).toPandas().requests.sum() == part.requests.sum() == half.request_id.nunique()
    requests.to_parquet(source / "delivery-2.parquet", coerce_timestamps="us")
    start_monitor(spark, str(source), out, bundle).awaitTermination()
    got = read_monitor(spark, out).orderBy("hour").toPandas().set_index("hour")

    once = requests.drop_duplicates("request_id").set_index("request_id").received_at.dt.floor("h")
    assert got.requests.to_dict() == once.value_counts().to_dict()
    rows = scored.assign(hour=scored.request_id.map(once))
    good = rows[rows.reason.isna()]
    count = lambda part: part.groupby("hour").size().reindex(got.index, fill_value=0).tolist()
    assert got.scored.tolist() == count(good) and got.rejected.tolist() == count(rows[rows.reason.notna()])
    assert got.alerts.tolist() == count(good[good.is_fraud == 1])
    for band in ("High", "Medium", "Low"):
        assert got[band.lower()].tolist() == count(good[good.risk_level == band])
    amounts = good[good.is_fraud == 1].groupby("hour").amount.sum().reindex(got.index, fill_value=0.0)
    assert got.alert_amount.tolist() == pytest.approx(amounts.tolist())
    assert monitor_request_stream(spark, tiny).toPandas().scored.sum() == len(good)


def test_drift_compares_shares_of_each_type(spark, tiny, scored):
    got = score_drift_by_type(spark, tiny).toPandas()
    good = scored[scored.reason.isna()]
    types = good.transaction_type.fillna("NAN").str.strip().str.upper()
    for kind, rows in got.groupby("type"):
        assert sorted(rows.risk_level) == ["High", "Low", "Medium"]
        own = good[types == kind]
        assert set(rows.requests) == {len(own)}
        for side in ("request_share", "holdout_share"):
            assert rows[side].isna().all() or rows[side].sum() == pytest.approx(1)
        for r in rows.itertuples():
            if len(own):
                assert r.request_share == pytest.approx((own.risk_level == r.risk_level).mean())
    assert set(types) <= set(got.type)
