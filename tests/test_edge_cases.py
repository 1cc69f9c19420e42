"""Small hand-built tables that pin the tricky semantics of each operator."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.functions import hours_crossed, shift_months
from tillscope.operators import commerce, evaluation, features, profiling, quality
from tillscope.sources import schemas

T = dt.datetime


def rows(df, order=None):
    return [r.asDict() for r in (df.orderBy(*order) if order else df).collect()]


def test_hours_crossed_counts_boundaries(spark):
    df = spark.createDataFrame([(T(2026, 6, 1, 10, 59), T(2026, 6, 1, 15, 0)), (T(2026, 6, 1, 10, 0), T(2026, 6, 1, 14, 59)),
                                (T(2026, 6, 1, 23, 59), T(2026, 6, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(hours_crossed("a", "b")).collect()] == [5, 4, 1]


def test_shift_months_clamps_to_month_end():
    assert shift_months(T(2026, 3, 31), -1) == T(2026, 2, 28)
    assert shift_months(T(2026, 7, 1), -3) == T(2026, 4, 1)


def _alerts(spark, data):
    return spark.createDataFrame(data, schemas.FRAUD_ALERTS)


def _tx(spark, data):
    return spark.createDataFrame(data, schemas.TRANSACTIONS)


def test_funnel_stages_are_independent_and_copies_count_once(spark):
    data = [("s1", "u", dt.date(2026, 6, 1), "web", 0, 0, 0, 1, None), ("s1", "u", dt.date(2026, 6, 1), "web", 0, 0, 0, 1, None),
            ("s2", "u", dt.date(2026, 6, 1), "web", 1, 1, 0, 0, 12.5), ("s3", "u", dt.date(2026, 6, 1), None, 1, 0, 0, 0, None)]
    out = {r["acquisition_channel"]: r for r in commerce.conversion_funnel(spark.createDataFrame(data, schemas.WEB_SESSIONS)).collect()}
    assert (out["web"]["sessions"], out["web"]["orders"], out["web"]["product_views"]) == (2, 1, 1)
    assert out["web"]["cart_abandonment_count"] == 0 and out[None]["sessions"] == 1


def _shop(spark, orders, buyers, items):
    return (spark.createDataFrame(orders, schemas.SHOP_ORDERS), spark.createDataFrame(buyers, schemas.BUYERS),
            spark.createDataFrame(items, schemas.ORDER_ITEMS))


def test_repeat_counting_lines_vs_orders(spark):
    o, b, i = _shop(spark, [("o1", "c1", "delivered", T(2025, 1, 5), None, None, T(2025, 1, 9), T(2025, 1, 20))],
                    [("c1", "p1", "01000", "city", "SP", "web")],
                    [("o1", 1, "x", "s", T(2025, 1, 6), 10.0, 1.0), ("o1", 2, "x", "s", T(2025, 1, 6), 10.0, 1.0)])
    assert rows(commerce.repeat_purchase_rate(b, o, i, count_lines=True))[0]["repeat_customers"] == 1
    assert rows(commerce.repeat_purchase_rate(b, o, i, count_lines=False))[0]["repeat_customers"] == 0


def test_seller_on_time_can_exceed_100_when_counting_lines(spark):
    o, _, i = _shop(spark, [("o1", "c1", "delivered", T(2025, 1, 5), None, None, T(2025, 1, 9), T(2025, 1, 20))], [],
                    [("o1", 1, "x", "s", T(2025, 1, 6), 10.0, 1.0), ("o1", 2, "x", "s", T(2025, 1, 6), 10.0, 1.0)])
    rv = spark.createDataFrame([("r1", "o1", 5, None, None, T(2025, 1, 10), T(2025, 1, 11))], schemas.ORDER_REVIEWS)
    assert rows(commerce.seller_delivery(i, o, rv, min_orders=1))[0]["on_time_delivery_pct"] == 200.0
    assert rows(commerce.seller_delivery(i, o, rv, min_orders=1, per_order=True))[0]["on_time_delivery_pct"] == 100.0


SCORED = [(0.10, 0), (0.29, 1), (0.50, 0), (0.50, 1), (0.90, 1)]


def test_threshold_sweep_best_and_auc(spark):
    scored = spark.createDataFrame(SCORED, "score double, label int")
    sweep = {round(r["threshold"], 2): r for r in evaluation.threshold_sweep(scored).collect()}
    assert len(sweep) == 80
    for t in (0.11, 0.2, 0.29):
        assert math.isclose(sweep[t]["f1"], 6 / 7)
    best = evaluation.best_threshold(evaluation.threshold_sweep(scored)).first()
    assert round(best["threshold"], 2) == 0.11
    assert evaluation.roc_auc(scored).first()["roc_auc"] == 0.75
    flipped = scored.select((1 - F.col("score")).alias("score"), "label")
    assert evaluation.roc_auc(flipped).first()["roc_auc"] == 0.25
    recalls = [sweep[t]["recall"] for t in sorted(sweep)]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = np.random.default_rng(7)
    s = np.round(rng.random(3000), 2)
    y = (rng.random(3000) < s).astype(int)
    pos, neg = s[y == 1], s[y == 0]
    expected = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int")
    assert math.isclose(evaluation.roc_auc(df, buckets=16).first()["roc_auc"], expected, rel_tol=1e-12)
    assert abs(evaluation.roc_auc_approx(df).first()["roc_auc"] - expected) <= 0.005


def test_risk_tiers_two_rows_each_and_empty_tier_on_equal_edges(spark):
    scored = spark.createDataFrame([(i / 10, i % 2) for i in range(1, 11)], "score double, label int")
    assert [r["alerts"] for r in rows(evaluation.risk_tiers(scored), ["tier_order"])] == [2, 2, 2, 2, 2]
    ties = spark.createDataFrame([(0.5, 0)] * 6 + [(0.9, 1)] * 4, "score double, label int")
    counts = [r["alerts"] for r in rows(evaluation.risk_tiers(ties), ["tier_order"])]
    assert sum(counts) == 10 and counts[1] == 0


def test_classification_report_rows(spark):
    scored = spark.createDataFrame(SCORED, "score double, label int")
    rep = {r["row_label"]: r for r in evaluation.classification_report(scored, 0.5).collect()}
    assert rep["1"]["precision"] == 2 / 3 and rep["1"]["recall"] == 2 / 3 and rep["accuracy"]["f1_score"] == 0.6
    assert rep["accuracy"]["precision"] is None and rep["weighted avg"]["support"] == 5


def test_quality_checks_and_dedup(spark):
    row = tuple([1.0] * 30) + (0,)
    neg = tuple([1.0] * 29) + (-5.0, 1)
    df = spark.createDataFrame([row, row, row, neg], schemas.CARD_TRANSACTIONS)
    report = quality.quality_checks(df).first()
    assert (report["duplicate_rows"], report["has_negative_amount"], report["label_is_binary"]) == (2, True, True)
    assert quality.deduplicate(df).count() == 2


def test_histogram_densities_integrate_to_one(spark):
    data = [tuple([0.0] * 29) + (float(a), c) for a, c in [(0, 0), (1, 0), (2, 0), (10, 0), (5, 1), (5, 1)]]
    hist = quality.class_histogram(spark.createDataFrame(data, schemas.CARD_TRANSACTIONS))
    for c in (0, 1):
        part = hist.filter(F.col("Class") == c).collect()
        assert len(part) == 50 and math.isclose(sum(r["density"] * (r["bin_end"] - r["bin_start"]) for r in part), 1.0)
    top = hist.filter((F.col("Class") == 0) & (F.col("bin") == 50)).first()
    assert top["count"] == 1


def test_total_charges_parsing(spark):
    df = spark.createDataFrame([("29.85",), (" ",), (" 12.5 ",), ("abc",)], "TotalCharges string")
    assert sorted(r[0] for r in quality.coerce_numeric(df, "TotalCharges").collect()) == [12.5, 29.85]


def test_tenure_bands_are_right_closed(spark):
    df = spark.createDataFrame([(t, "Yes") for t in (0, 6, 7, 72, 73)], "tenure int, Churn string")
    out = profiling.rate_by_band(df, "tenure", [0, 6, 12, 24, 72], ["a", "b", "c", "d"], F.col("Churn") == "Yes")
    assert [r["customers"] for r in rows(out, ["band_order"])] == [1, 1, 0, 1]


def test_missing_counts_blank_option(spark):
    df = spark.createDataFrame([("a", 1.0), (" ", float("nan")), (None, None)], "t string, x double")
    plain = {r["column_name"]: r["missing"] for r in profiling.missing_counts(df).collect()}
    blank = {r["column_name"]: r["missing"] for r in profiling.missing_counts(df, blank_as_null=True).collect()}
    assert plain == {"t": 1, "x": 2} and blank == {"t": 2, "x": 2}


def test_exact_quantiles_match_numpy(spark):
    from tillscope.operators.ranking import exact_quantiles
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0], buckets=4).first()
    assert [got[f"q{i}"] for i in range(5)] == pytest.approx(list(np.quantile(values, [0, 0.25, 0.5, 0.75, 1])))


def test_stratified_split_quotas_and_determinism(spark):
    df = spark.range(0, 1003).select(F.col("id"), (F.col("id") % 100 == 0).cast("int").alias("y"))
    split = features.stratified_split(df, "y", 0.2, 42, key_cols=["id"])
    counts = {(r["y"], r["split"]): r["count"] for r in split.groupBy("y", "split").count().collect()}
    quotas = features.test_quotas({0: 992, 1: 11}, 0.2)
    assert sum(quotas.values()) == math.ceil(0.2 * 1003)
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    again = features.stratified_split(df, "y", 0.2, 42, key_cols=["id"])
    assert split.filter("split = 'test'").select("id").subtract(again.filter("split = 'test'").select("id")).count() == 0
    assert split.count() == 1003 and split.select("id").distinct().count() == 1003


def test_standardize_uses_train_statistics(spark):
    df = spark.createDataFrame([(1.0, "train"), (2.0, "train"), (3.0, "train"), (10.0, "test")], "x double, split string")
    out = {r["x"]: r["x_scaled"] for r in features.standardize(df, ["x"]).collect()}
    assert out[1.0] == pytest.approx(-1.2247448714) and out[10.0] == pytest.approx((10 - 2) / math.sqrt(2 / 3))


def test_one_hot_drops_first_level_and_caps_levels(spark):
    df = spark.createDataFrame([(1, "Two year", "No"), (2, "Month-to-month", "Yes"), (3, "One year", None)],
                               "id int, Contract string, Partner string")
    levels = features.one_hot_levels(df, ["Contract", "Partner"])
    assert levels == {"Contract": ["Month-to-month", "One year", "Two year"], "Partner": ["No", "Yes"]}
    encoded, names = features.one_hot_encode(df, ["Contract", "Partner"], levels)
    assert names == ["Contract_One year", "Contract_Two year", "Partner_Yes"]
    got = {r["id"]: (r["Contract_One year"], r["Contract_Two year"], r["Partner_Yes"]) for r in encoded.collect()}
    assert got == {1: (0.0, 1.0, 0.0), 2: (0.0, 0.0, 1.0), 3: (1.0, 0.0, 0.0)}
    with pytest.raises(ValueError):
        features.one_hot_levels(spark.range(50).selectExpr("cast(id as string) as k"), ["k"], max_levels=10)


def test_whole_days_ignore_session_time_zone(spark):
    from tillscope.functions import whole_days
    df = spark.createDataFrame([(T(2026, 3, 7, 12, 0), T(2026, 3, 8, 12, 0))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(whole_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_blank_text_of_tabs_and_breaks_is_missing(spark):
    table = spark.createDataFrame([("\t",), (" \n",), ("",), ("x",), (None,)], "c string")
    assert profiling.missing_counts(table, blank_as_null=True).first()["missing"] == 4


def test_recoverable_share_keeps_its_decimals(spark):
    row = ("s", "u", dt.date(2026, 6, 20), "Email", 1, 1, 0, 0, 100.0)
    sessions = spark.createDataFrame([row], schemas.WEB_SESSIONS)
    assert commerce.cart_abandonment(sessions, recoverable_share=0.125).first()["recoverable_margin_est"] == 12.5
