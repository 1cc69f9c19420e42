"""Quality of the alert fraud score against confirmed outcomes, with DuckDB reference SQL.

Labelled alerts are those confirmed as fraud (label 1) or closed as false positives (label 0);
repeated alert rows are identical, so each ``alert_id`` counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import evaluation as ev
from tillscope.session import cut_lineage, scratch_path
from tillscope.sources import read_table, write_csv

POSITIVE_OUTCOME = "CONFIRMED_FRAUD"
NEGATIVE_OUTCOME = "FALSE_POSITIVE"


def labelled_alerts(alerts: DataFrame) -> DataFrame:
    """One row per labelled alert id: ``label`` (1 confirmed fraud, 0 false positive) and ``score``."""
    return (
        alerts.filter(F.col("alert_outcome").isin(POSITIVE_OUTCOME, NEGATIVE_OUTCOME))
        .select(
            "alert_id",
            F.when(F.col("alert_outcome") == POSITIVE_OUTCOME, 1).otherwise(0).alias("label"),
            F.col("fraud_score").alias("score"),
        )
        .dropDuplicates(["alert_id"])
    )


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_alerts(read_table(spark, folder, "fraud_alerts"))


def _scored_once(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled alerts materialised once in the shared checkpoint folder, for reports that make
    several passes (quantile edges, then tiers; sweep, AUC and counts): the raw alerts are read
    and deduplicated a single time."""
    return cut_lineage(_scored(spark, folder))


SWEEP_COLUMNS = ["threshold", "precision", "recall", "f1", "false_positives"]


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and false positives of the alert score at thresholds 0.10..0.89."""
    return ev.threshold_sweep(_scored(spark, folder)).select(*SWEEP_COLUMNS)


def alert_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The F1-best alert threshold on the grid (lowest wins ties)."""
    return ev.best_threshold(ev.threshold_sweep(_scored(spark, folder))).select(*SWEEP_COLUMNS)


def alert_threshold_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """F1-best threshold against 0.50: recall, false positives, fraud caught, and the change."""
    return ev.threshold_tradeoff(ev.threshold_sweep(_scored(spark, folder)), 0.50, with_caught=True)


def alert_classifier_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and KPIs of the alert score at 0.50, with exact ROC-AUC."""
    return ev.classifier_kpis(_scored_once(spark, folder), 0.50)


def alert_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC of the alert score (ties half credit)."""
    return ev.roc_auc(_scored(spark, folder))


def alert_roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """ROC-AUC of the alert score from fixed-size per-class quantile sketches."""
    return ev.roc_auc_approx(_scored(spark, folder))


def alert_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of alert predictions at 0.50."""
    return ev.classification_report(_scored(spark, folder), 0.50)


def alert_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Five exact score-quantile tiers of labelled alerts with the confirmed-fraud rate in each."""
    return ev.risk_tiers(_scored_once(spark, folder))


def alert_risk_tiers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Five sketch-based score-quantile tiers of labelled alerts (for very large alert volumes)."""
    return ev.risk_tiers(_scored(spark, folder), approximate=True)


def alert_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed-fraud rate per alert-score decile against the decile's mean score."""
    return ev.calibration(_scored_once(spark, folder), bins=10)


def alert_metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-line formatted KPI summary at the F1-best threshold, also written as one CSV file."""
    summary = ev.metrics_summary(_scored_once(spark, folder))
    write_csv(summary, scratch_path(spark, "alert_kpi_summary"))
    return summary


_LABELLED = """
  SELECT DISTINCT ON (alert_id) alert_id, CASE WHEN alert_outcome = 'CONFIRMED_FRAUD' THEN 1 ELSE 0 END AS label,
         fraud_score AS score
  FROM fraud_alerts WHERE alert_outcome IN ('CONFIRMED_FRAUD', 'FALSE_POSITIVE')"""

_SWEEP = f"""
  WITH s AS ({_LABELLED}),
  g AS (SELECT i / 100 AS t FROM range(10, 90) r(i)),
  c AS (SELECT g.t, count(CASE WHEN s.score >= g.t AND s.label = 1 THEN 1 END) AS tp,
               count(CASE WHEN s.score >= g.t AND s.label = 0 THEN 1 END) AS fp,
               count(CASE WHEN s.score < g.t AND s.label = 1 THEN 1 END) AS fn
        FROM g, s GROUP BY g.t),
  m AS (SELECT t, tp, fp, COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0) AS p,
               COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0) AS r FROM c)
  SELECT t AS threshold, p AS precision, r AS recall, COALESCE(2 * p * r / NULLIF(p + r, 0), 0) AS f1,
         fp AS false_positives, tp
  FROM m"""

ALERT_THRESHOLD_SWEEP_SQL = f"SELECT threshold, precision, recall, f1, false_positives FROM ({_SWEEP}) x"

ALERT_BEST_THRESHOLD_SQL = (
    f"SELECT threshold, precision, recall, f1, false_positives FROM ({_SWEEP}) x ORDER BY f1 DESC, threshold LIMIT 1"
)

ALERT_ROC_AUC_SQL = f"""
WITH s AS ({_LABELLED}),
p AS (SELECT score FROM s WHERE label = 1), n AS (SELECT score FROM s WHERE label = 0)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) FROM p, n)::DOUBLE
       / NULLIF((SELECT count(*) FROM p) * (SELECT count(*) FROM n), 0)::DOUBLE AS roc_auc
"""

ALERT_CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({_LABELLED}),
c AS (SELECT count(CASE WHEN score >= 0.5 AND label = 1 THEN 1 END)::DOUBLE AS tp,
             count(CASE WHEN score >= 0.5 AND label = 0 THEN 1 END)::DOUBLE AS fp,
             count(CASE WHEN score < 0.5 AND label = 1 THEN 1 END)::DOUBLE AS fn,
             count(CASE WHEN score < 0.5 AND label = 0 THEN 1 END)::DOUBLE AS tn FROM s),
m AS (SELECT *, COALESCE(tp / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS r1,
             COALESCE(tn / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn / NULLIF(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0,
             tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS n FROM m)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, COALESCE((tp + tn) / NULLIF(n, 0), 0), n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', COALESCE((p0 * s0 + p1 * s1) / NULLIF(n, 0), 0), COALESCE((r0 * s0 + r1 * s1) / NULLIF(n, 0), 0),
                 COALESCE((f0 * s0 + f1 * s1) / NULLIF(n, 0), 0), n::BIGINT FROM f
"""

ALERT_RISK_TIERS_SQL = f"""
WITH s AS ({_LABELLED}),
e AS (SELECT quantile_cont(score, 0.2) AS q1, quantile_cont(score, 0.4) AS q2, quantile_cont(score, 0.6) AS q3,
             quantile_cont(score, 0.8) AS q4 FROM s),
t AS (SELECT CASE WHEN score <= q1 THEN 1 WHEN score <= q2 THEN 2 WHEN score <= q3 THEN 3 WHEN score <= q4 THEN 4 ELSE 5 END
             AS tier_order, label FROM s, e),
names AS (SELECT * FROM (VALUES ('Low', 1), ('Low-Mid', 2), ('Mid', 3), ('Mid-High', 4), ('High', 5)) v(tier, tier_order))
SELECT names.tier, CAST(names.tier_order AS INTEGER) AS tier_order, count(t.label) AS alerts,
       count(CASE WHEN t.label = 1 THEN 1 END) AS positives,
       100.0::DOUBLE * count(CASE WHEN t.label = 1 THEN 1 END) / NULLIF(count(t.label), 0)::DOUBLE AS positive_rate_pct
FROM names LEFT JOIN t ON t.tier_order = names.tier_order GROUP BY names.tier, names.tier_order
"""

ALERT_CLASSIFIER_KPIS_SQL = f"""
WITH s AS ({_LABELLED}),
c AS (SELECT count(CASE WHEN score >= 0.5 AND label = 1 THEN 1 END) AS tp, count(CASE WHEN score >= 0.5 AND label = 0 THEN 1 END) AS fp,
             count(CASE WHEN score < 0.5 AND label = 1 THEN 1 END) AS fn, count(CASE WHEN score < 0.5 AND label = 0 THEN 1 END) AS tn
      FROM s),
m AS (SELECT *, CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall, CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
             CAST(fp AS DOUBLE) / NULLIF(fp + tn, 0) AS false_positive_rate FROM c)
SELECT 0.5::DOUBLE AS threshold, tp, fp, fn, tn, recall, precision, false_positive_rate,
       2 * precision * recall / NULLIF(precision + recall, 0) AS f1, ({ALERT_ROC_AUC_SQL.replace("SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,", "SELECT")}) AS roc_auc
FROM m
"""

ALERT_THRESHOLD_TRADEOFF_SQL = f"""
WITH w AS ({_SWEEP}),
p AS (SELECT count(*) AS total FROM ({_LABELLED}) s WHERE label = 1),
b AS (SELECT * FROM w ORDER BY f1 DESC, threshold LIMIT 1),
d AS (SELECT * FROM w WHERE abs(threshold - 0.5) < 1e-9)
SELECT d.threshold AS default_threshold, d.f1 AS default_f1, d.recall AS default_recall,
       d.false_positives AS default_false_positives, d.tp AS default_caught,
       b.threshold AS best_threshold, b.f1 AS best_f1, b.recall AS best_recall, b.false_positives AS best_false_positives,
       b.tp AS best_caught, p.total AS total_positives, b.false_positives - d.false_positives AS fp_change
FROM d, b, p
"""

ALERT_SCORE_CALIBRATION_SQL = f"""
WITH s AS ({_LABELLED}),
e AS (SELECT {", ".join(f"quantile_cont(score, {k / 10}) AS q{k}" for k in range(1, 10))} FROM s),
b AS (SELECT CASE {" ".join(f"WHEN score <= q{k} THEN {k}" for k in range(1, 10))} ELSE 10 END AS bin, score, label FROM s, e),
a AS (SELECT CAST(bin AS INTEGER) AS bin, count(*) AS alerts,
             avg(score) AS mean_score,
             count(CASE WHEN label = 1 THEN 1 END) AS positives FROM b GROUP BY bin)
SELECT bin, alerts, mean_score, positives, 100.0::DOUBLE * positives / alerts::DOUBLE AS positive_rate_pct,
       100.0::DOUBLE * positives / alerts::DOUBLE - 100.0 * mean_score AS calibration_gap_pts
FROM a
"""
