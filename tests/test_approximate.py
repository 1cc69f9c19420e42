"""Approximate reports stay within their stated error of the exact ones."""

import pytest

from tillscope.plans import alerts, churn, commerce, segmentation


def test_funnel_approx_within_two_percent(spark, sf001):
    exact = {r["acquisition_channel"]: r for r in commerce.conversion_funnel_report(spark, sf001).collect()}
    approx = {r["acquisition_channel"]: r for r in commerce.conversion_funnel_approx_report(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for ch, e in exact.items():
        for c in ("sessions", "product_views", "cart_adds", "checkouts", "orders"):
            assert abs(approx[ch][c] - e[c]) <= 0.02 * e[c]


def test_roc_auc_approx_within_bound(spark, sf001):
    exact = alerts.alert_roc_auc(spark, sf001).first()
    approx = alerts.alert_roc_auc_approx(spark, sf001).first()
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(approx["roc_auc"] - exact["roc_auc"]) <= 0.005


def test_risk_tiers_approx_within_two_percent(spark, sf001):
    exact = {r["tier"]: r["alerts"] for r in alerts.alert_risk_tiers(spark, sf001).collect()}
    approx = {r["tier"]: r["alerts"] for r in alerts.alert_risk_tiers_approx(spark, sf001).collect()}
    total = sum(exact.values())
    assert sum(approx.values()) == total and len(approx) == 5
    assert all(abs(approx[t] - exact[t]) <= 0.02 * total for t in exact)


def test_describe_approx_quartiles_within_rank_error(spark, sf001):
    exact = {r["column_name"]: r for r in churn.subscribers_describe_numeric(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in churn.subscribers_describe_numeric_approx(spark, sf001).collect()}
    values = {c: sorted(r[c] for r in churn.subscribers(spark, sf001).select(c).collect() if r[c] is not None)
              for c in exact}
    for c, e in exact.items():
        for k in ("count", "mean", "min", "max"):
            assert approx[c][k] == pytest.approx(e[k])
        n = len(values[c])
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo, hi = max(0, int(q * (n - 1) - 0.01 * n) - 1), min(n - 1, int(q * (n - 1) + 0.01 * n) + 1)
            assert values[c][lo] <= approx[c][name] <= values[c][hi]


def test_sampled_silhouette_equals_exact_when_sample_covers_all(spark, sf001):
    exact = segmentation.segment_silhouette(spark, sf001).first()["silhouette"]
    sampled = segmentation.segment_silhouette_sampled(spark, sf001).first()
    assert sampled["silhouette"] == pytest.approx(exact, abs=1e-12)
