"""Reports without reference SQL, checked on the sf0.01 tables against brute force or their laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_result
from tillscope.operators import features
from tillscope.plans import alerts, card_fraud, churn, segmentation


@pytest.fixture(scope="module")
def alert_sweep(sf001):
    return duckdb_result(sf001, alerts._SWEEP).sort_values("threshold").reset_index(drop=True)


def test_alert_tradeoff_from_sweep(spark, sf001, alert_sweep):
    got = alerts.alert_threshold_tradeoff(spark, sf001).first()
    best = alert_sweep.sort_values(["f1", "threshold"], ascending=[False, True]).iloc[0]
    default = alert_sweep[np.isclose(alert_sweep["threshold"], 0.5)].iloc[0]
    assert got["best_threshold"] == pytest.approx(best["threshold"]) and got["best_caught"] == best["tp"]
    assert got["default_false_positives"] == default["false_positives"]
    assert got["fp_change"] == best["false_positives"] - default["false_positives"]
    assert got["best_f1"] >= got["default_f1"]


def test_alert_kpis_and_summary_brute_force(spark, sf001, alert_sweep):
    lab = duckdb_result(sf001, alerts._LABELLED)
    pred = lab["score"] >= 0.5
    tp, fp = int((pred & (lab["label"] == 1)).sum()), int((pred & (lab["label"] == 0)).sum())
    fn, tn = int((~pred & (lab["label"] == 1)).sum()), int((~pred & (lab["label"] == 0)).sum())
    k = alerts.alert_classifier_kpis(spark, sf001).first()
    assert (k["tp"], k["fp"], k["fn"], k["tn"]) == (tp, fp, fn, tn)
    assert k["false_positive_rate"] == pytest.approx(fp / (fp + tn))
    auc = alerts.alert_roc_auc(spark, sf001).first()["roc_auc"]
    assert k["roc_auc"] == auc
    summary = dict(alerts.alert_metrics_summary(spark, sf001).collect())
    best = alert_sweep.sort_values(["f1", "threshold"], ascending=[False, True]).iloc[0]
    assert summary["F1 Score"] == f"{best['f1']:.4f}" and summary["ROC-AUC"] == f"{auc:.4f}"
    assert summary["Precision"] == f"{best['precision'] * 100:.2f}%"
    assert summary["True Positives (Caught Fraud)"] == f"{int(best['tp']):,}"


def test_card_split_standardize_and_weights(spark, sf001):
    split = card_fraud.card_stratified_split(spark, sf001).toPandas()
    dedup = duckdb_result(sf001, card_fraud.CARD_DEDUPLICATE_SQL)
    assert len(split) == len(dedup)
    counts = dedup["Class"].value_counts().to_dict()
    quotas = features.test_quotas(counts, 0.2)
    test = split[split["split"] == "test"]["Class"].value_counts().to_dict()
    assert test == {c: q for c, q in quotas.items() if q}
    scaled = card_fraud.card_standardize(spark, sf001).toPandas()
    train = scaled[scaled["split"] == "train"]
    for c in ("Amount_scaled", "Time_scaled"):
        assert train[c].mean() == pytest.approx(0, abs=1e-9) and train[c].std(ddof=0) == pytest.approx(1)
    w = {r["Class"]: r for r in card_fraud.card_class_weights(spark, sf001).collect()}
    n_train = {c: n - quotas[c] for c, n in counts.items()}
    total = sum(n_train.values())
    assert w[0]["weight"] == pytest.approx(total / (2 * n_train[0])) and w[0]["pos_weight_ratio"] is None
    assert w[1]["pos_weight_ratio"] == pytest.approx(n_train[0] / n_train[1])


def test_fraud_model_reports_keep_their_laws(spark, sf001):
    scores = card_fraud.fraud_scores(spark, sf001)
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.filter((F.col("score") >= 0.5) != (F.col("predicted") == 1)).count() == 0
    sweep = card_fraud.fraud_threshold_sweep(spark, sf001).orderBy("threshold").collect()
    assert len(sweep) == 80 and sum(r["is_best"] for r in sweep) == 1
    assert all(a["recall"] >= b["recall"] and a["false_positives"] >= b["false_positives"] for a, b in zip(sweep, sweep[1:]))
    trade = card_fraud.fraud_threshold_tradeoff(spark, sf001).first()
    assert trade["best_f1"] >= trade["default_f1"]
    report = card_fraud.fraud_model_classification_report(spark, sf001).collect()
    assert {(r["model"], r["row_label"]) for r in report} == {
        (m, lab) for m in ("logistic", "random_forest") for lab in ("0", "1", "accuracy", "macro avg", "weighted avg")
    }
    imp = card_fraud.fraud_feature_importance(spark, sf001).collect()
    assert [r["rank"] for r in imp] == list(range(1, 16))
    assert all(r["importance"] >= 0 for r in imp)
    job = dict(card_fraud.fraud_model_job(spark, sf001).collect())
    assert len(job) == 8 and job["Precision"].endswith("%")


def test_churn_clean_and_split(spark, sf001):
    raw = duckdb_result(sf001, "SELECT * FROM subscribers")
    parsed = pd.to_numeric(raw["TotalCharges"].str.strip(), errors="coerce")
    clean = churn.subscribers_total_charges_clean(spark, sf001).toPandas().set_index("customerID")
    assert len(clean) == int(parsed.notna().sum())
    assert np.allclose(clean.loc[raw.loc[parsed.notna(), "customerID"], "TotalCharges"], parsed.dropna())
    split = churn.churn_stratified_split(spark, sf001).toPandas()
    labels = split["label"].value_counts().to_dict()
    quotas = features.test_quotas(labels, 0.2)
    assert split[split["split"] == "test"]["label"].value_counts().to_dict() == quotas
    w = churn.churn_class_weights(spark, sf001).first()
    assert w["train_positives"] == labels[1] - quotas[1] and w["scale_pos_weight"] == pytest.approx(
        (labels[0] - quotas[0]) / (labels[1] - quotas[1]))


def test_churn_model_reports_keep_their_laws(spark, sf001):
    scores = churn.churn_scores(spark, sf001).toPandas()
    assert scores["score"].between(0, 1).all()
    assert scores[scores["label"] == 1]["score"].mean() > scores[scores["label"] == 0]["score"].mean()
    sweep = churn.churn_threshold_sweep(spark, sf001).orderBy("threshold").collect()
    assert sum(r["is_best"] for r in sweep) == 1
    assert all(a["recall"] >= b["recall"] for a, b in zip(sweep, sweep[1:]))
    tiers = churn.churn_risk_tiers(spark, sf001).orderBy("tier_order").collect()
    assert sum(r["customers"] for r in tiers) == len(scores)
    assert tiers[-1]["churn_rate_pct"] > tiers[0]["churn_rate_pct"]
    edges = np.quantile(scores["score"], [0.2, 0.4, 0.6, 0.8])
    expected = np.searchsorted(edges, scores["score"], side="left") + 1
    assert [r["customers"] for r in tiers] == [int((expected == k).sum()) for k in range(1, 6)]
    share = churn.churn_contract_importance_share(spark, sf001).first()["contract_share"]
    top = churn.churn_feature_importance(spark, sf001).collect()
    assert 0 <= share <= 1 and len(top) == 12
    metrics = dict(churn.churn_model_job(spark, sf001).collect())
    assert len(metrics) == 9 and metrics["F1-opt threshold"] == f"{[r['threshold'] for r in sweep if r['is_best']][0]:.2f}"


def test_churn_exploration_matches_rates(spark, sf001):
    findings = {(r["dimension"], r["level"]): r for r in churn.churn_exploration_job(spark, sf001).collect()}
    raw = duckdb_result(sf001, "SELECT * FROM subscribers")
    assert findings[("overall", "all")]["customers"] == len(raw)
    for c in ("Contract", "InternetService"):
        for level, part in raw.groupby(c):
            assert findings[(c, level)]["churned"] == int((part["Churn"] == "Yes").sum())
    assert sum(findings[("tenure_band", b)]["customers"] for b in churn.TENURE_BANDS) == int(
        ((raw["tenure"] > 0) & (raw["tenure"] <= 72)).sum())


def test_segmentation_laws(spark, sf001):
    seg_rows = segmentation.segment_labels(spark, sf001).toPandas()
    scaled = segmentation.rfm_log_standardized(spark, sf001).toPandas().set_index("customer_id")
    x = scaled.loc[seg_rows["customer_id"], ["r_scaled", "f_scaled", "m_scaled"]].to_numpy()
    c = seg_rows["cluster"].to_numpy()
    means = np.vstack([x[c == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), c] <= d.min(axis=1) + 1e-9)
    assert list(np.argsort(means[:, 0])) == list(range(5))
    by = seg_rows.groupby("cluster")[["recency", "frequency", "monetary"]].mean()
    med = by["monetary"].median()
    for k, r in by.iterrows():
        if r.recency < 60 and r.frequency > 10:
            want = "Champions"
        elif r.recency > 150:
            want = "At Risk / Churned"
        elif r.frequency <= 2 and r.recency < 60:
            want = "New / One-Time Buyers"
        elif r.monetary > med:
            want = "Loyal Customers"
        else:
            want = "Potential Loyalists"
        assert set(seg_rows[seg_rows["cluster"] == k]["label"]) == {want}
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    sil = []
    for i in range(len(x)):
        own = c == c[i]
        if own.sum() == 1:
            sil.append(0.0)
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, c == k].mean() for k in set(c) if k != c[i])
        sil.append((b - a) / max(a, b))
    assert segmentation.segment_silhouette(spark, sf001).first()["silhouette"] == pytest.approx(np.mean(sil), rel=1e-9)
    profiles = segmentation.segment_profiles(spark, sf001).orderBy("label_order").collect()
    assert [r["label"] for r in profiles] == segmentation.seg.LABEL_ORDER
    for r in profiles:
        part = seg_rows[seg_rows["label"] == r["label"]]
        assert (r["customers"] or 0) == len(part)
        if len(part):
            assert r["total_revenue"] == pytest.approx(round(part["monetary"].sum(), 2))
    sweep = segmentation.kmeans_sweep(spark, sf001).orderBy("k").collect()
    assert [r["k"] for r in sweep] == list(range(2, 11)) and [r["chosen"] for r in sweep].count(True) == 1
    assert sweep[3]["inertia"] == pytest.approx(float(d[np.arange(len(x)), c].sum()))
    pca = segmentation.rfm_pca_projection(spark, sf001).toPandas()
    w = np.linalg.eigvalsh(np.cov(scaled.to_numpy().T))
    assert pca["pc1_ratio"].iloc[0] == pytest.approx(w[-1] / w.sum()) and math.isclose(pca["pc1"].mean(), 0, abs_tol=1e-9)


def test_segment_migration_against_brute_force(spark, sf001):
    lines = duckdb_result(sf001, segmentation.INVOICE_LINES_CLEAN_SQL)
    full = duckdb_result(sf001, segmentation.RFM_FEATURES_SQL).set_index("customer_id")
    before = lines[lines["invoice_date"] < pd.Timestamp(segmentation.MIGRATION_SNAPSHOT)]
    snap = before["invoice_date"].max() + pd.Timedelta(days=1)
    grouped = before.assign(rev=before["quantity"] * before["price"]).groupby("customer_id")
    rfm = pd.DataFrame({
        "recency": ((snap - grouped["invoice_date"].max()) / pd.Timedelta(days=1)).apply(math.floor),
        "frequency": grouped["invoice"].nunique(),
        "monetary": grouped["rev"].sum(),
    })
    logs_full = np.log1p(full[["recency", "frequency", "monetary"]].to_numpy(dtype=float))
    mean, std = logs_full.mean(axis=0), logs_full.std(axis=0)
    std[std == 0] = 1.0
    x = (np.log1p(rfm[["recency", "frequency", "monetary"]].to_numpy(dtype=float)) - mean) / std
    centers = np.array(segmentation.kmeans_model(spark, sf001).clusterCenters())
    order = sorted(range(len(centers)), key=lambda i: tuple(centers[i]))
    renumber = {old: new for new, old in enumerate(order)}
    nearest = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    names = {r["cluster"]: r["label"] for r in segmentation.segment_labels(spark, sf001).select("cluster", "label").distinct().collect()}
    want_from = {cid: names[renumber[k]] for cid, k in zip(rfm.index, nearest)}
    after = {r["customer_id"]: r["label"] for r in segmentation.segment_labels(spark, sf001).collect()}
    expected = {}
    for cid, to in after.items():
        key = (want_from.get(cid, "Not yet active"), to)
        expected[key] = expected.get(key, 0) + 1
    flows = segmentation.rfm_segment_migration(spark, sf001).collect()
    assert {(r["from_segment"], r["to_segment"]): r["customers"] for r in flows} == expected
    shares = {}
    for r in flows:
        shares[r["from_segment"]] = shares.get(r["from_segment"], 0.0) + r["pct_of_from"]
    assert all(v == pytest.approx(100.0) for v in shares.values())
