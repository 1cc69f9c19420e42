"""Card-fraud model job and its parts over ``card_transactions``.

Flow: validate, remove whole-row duplicates, seeded stratified 80/20 split, z-score Amount and Time
with training statistics, balanced class weights, then a logistic regression and a random forest.
The forest is carried forward: its held-out scores are swept over thresholds and summarised.
The deduplicated table, the prepared (split and scaled) one and each model's held-out scores are
checkpointed to the shared folder once, and every fit and report reads those.  They and the saved
models belong to one input version (location, modification time, size), so a changed table is
prepared and fitted afresh.
"""

from __future__ import annotations

import logging
from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import drift
from tillscope.operators import evaluation as ev
from tillscope.operators import features as fe
from tillscope.operators import models as mdl
from tillscope.operators import quality as q
from tillscope.session import cut_lineage, scratch_path
from tillscope.sources import read_table, table_stamp, write_csv, write_table
from tillscope.sources.schemas import CARD_FEATURES

log = logging.getLogger(__name__)

LABEL = "Class"
SEED = 42
SCALED = ["Amount", "Time"]
MODEL_FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount_scaled", "Time_scaled"]
SOURCE_COLUMNS = CARD_FEATURES + [LABEL]

FOREST = {"num_trees": 100, "seed": SEED}


def _stamp(spark: SparkSession, folder: str) -> tuple:
    return table_stamp(spark, folder, "card_transactions")


def cards(spark: SparkSession, folder: str) -> DataFrame:
    """Raw card transactions with the declared schema."""
    return read_table(spark, folder, "card_transactions")


def deduplicated_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions with whole-row duplicates removed, checkpointed."""
    return _deduplicated(spark, folder, _stamp(spark, folder))


@lru_cache(maxsize=8)
def _deduplicated(spark: SparkSession, folder: str, stamp: tuple) -> DataFrame:
    return cut_lineage(q.deduplicate(cards(spark, folder)))


def prepared_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated rows with ``split`` and train-scaled ``Amount_scaled`` / ``Time_scaled``, checkpointed."""
    return _prepared(spark, folder, _stamp(spark, folder))


@lru_cache(maxsize=8)
def _prepared(spark: SparkSession, folder: str, stamp: tuple) -> DataFrame:
    split = fe.stratified_split(_deduplicated(spark, folder, stamp), LABEL, 0.2, SEED)
    return cut_lineage(fe.standardize(split, SCALED))


def _weighted_train(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepared_cards(spark, folder)
    weights = fe.class_weights(prepared, LABEL)
    return fe.with_weights(prepared.filter(F.col("split") == "train"), weights, LABEL)


def fitted_model(spark: SparkSession, folder: str, kind: str) -> PipelineModel:
    """The 'logistic' or 'random_forest' model, trained once per table version and saved for later scoring."""

    def fit() -> PipelineModel:
        train = _weighted_train(spark, folder)
        if kind == "logistic":
            return mdl.train_logistic(train, MODEL_FEATURES, LABEL, "weight")
        return mdl.train_random_forest(train, MODEL_FEATURES, LABEL, "weight", **FOREST)

    settings = FOREST if kind == "random_forest" else {}
    return mdl.fitted_once(spark, f"card-{kind}", (_stamp(spark, folder)[1:], SEED, settings), fit)


def test_scores(spark: SparkSession, folder: str, kind: str = "random_forest") -> DataFrame:
    """Held-out rows with the model's fraud probability ``score`` and ``predicted`` at 0.50, checkpointed."""
    return _scored(spark, folder, _stamp(spark, folder), kind)


@lru_cache(maxsize=8)
def _scored(spark: SparkSession, folder: str, stamp: tuple, kind: str) -> DataFrame:
    test = _prepared(spark, folder, stamp).filter(F.col("split") == "test")
    return cut_lineage(mdl.score(fitted_model(spark, folder, kind), test, 0.5))


def _quality_row(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    scored = test_scores(spark, folder, kind).select(F.col(LABEL).alias("label"), "score")
    kpis = ev.classifier_kpis(scored, 0.5)
    return kpis.select(
        F.lit(kind).alias("model"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("test_positives"),
        "roc_auc", "recall", "precision",
    )


# ---------------------------------------------------------------- reports

def card_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report on raw card transactions (nothing removed)."""
    return q.quality_checks(cards(spark, folder), "Amount", LABEL)


def card_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated card table and return it; logs rows and frauds left."""
    out = write_table(deduplicated_cards(spark, folder), scratch_path(spark, "card_transactions_dedup"))
    clean = spark.read.parquet(out).select(*SOURCE_COLUMNS)
    stats = clean.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("frauds")).first()
    log.info("deduplicated card transactions: %d rows, %d frauds", stats["rows"], stats["frauds"])
    return clean


def card_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of each class after deduplication."""
    return q.class_distribution(deduplicated_cards(spark, folder), LABEL, "rows")


def card_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class density histogram of amounts in 50 bins over each class's own range."""
    return q.class_histogram(deduplicated_cards(spark, folder), "Amount", LABEL, 50)


def card_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated rows with their seeded stratified 'train' / 'test' assignment."""
    return prepared_cards(spark, folder).select(*SOURCE_COLUMNS, "split")


def card_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Split rows with Amount and Time z-scored by training statistics."""
    return prepared_cards(spark, folder).select(*SOURCE_COLUMNS, "split", "Amount_scaled", "Time_scaled")


def card_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights from training class counts."""
    return fe.class_weights(prepared_cards(spark, folder), LABEL)


def train_fraud_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of the balanced logistic regression."""
    return _quality_row(spark, folder, "logistic")


def train_fraud_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of the balanced 100-tree random forest."""
    return _quality_row(spark, folder, "random_forest")


def fraud_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 features of the forest by importance."""
    imp = mdl.feature_importance(spark, fitted_model(spark, folder, "random_forest"), MODEL_FEATURES)
    return mdl.top_features(imp, 15)


def fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out transaction with the forest's fraud probability and its 0.50 decision."""
    return test_scores(spark, folder).select(*SOURCE_COLUMNS, "score", "predicted")


def fraud_model_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report at 0.50 of both models on the held-out rows."""
    parts = []
    for kind in ("logistic", "random_forest"):
        scored = test_scores(spark, folder, kind).select(F.col(LABEL).alias("label"), "score")
        parts.append(ev.classification_report(scored, 0.5).select(F.lit(kind).alias("model"), "*"))
    return parts[0].unionByName(parts[1])


def _forest_scored(spark: SparkSession, folder: str) -> DataFrame:
    return test_scores(spark, folder, "random_forest").select(F.col(LABEL).alias("label"), "score")


def fraud_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Forest precision, recall, F1 and false positives at 0.10..0.89 with the best row marked."""
    sweep = ev.threshold_sweep(_forest_scored(spark, folder))
    return ev.mark_best(sweep).select("threshold", "precision", "recall", "f1", "false_positives", "is_best")


def fraud_threshold_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Forest F1-best threshold against 0.50."""
    return ev.threshold_tradeoff(ev.threshold_sweep(_forest_scored(spark, folder)), 0.5, with_caught=False)


def fraud_model_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """End-to-end fraud model job; writes every intermediate report and returns the KPI summary.

    Outputs under ``out``: validation report, deduplicated table, class distribution, amount
    histogram, per-model classification reports, forest threshold sweep, feature importance and the
    eight-line KPI summary as one CSV with a header.
    """
    out = out or scratch_path(spark, "fraud_model_job")
    write_csv(card_quality_checks(spark, folder), f"{out}/validation")
    write_table(deduplicated_cards(spark, folder), f"{out}/card_transactions_dedup")
    write_csv(card_class_distribution(spark, folder), f"{out}/class_distribution")
    write_csv(card_amount_histogram(spark, folder), f"{out}/amount_histogram")
    write_csv(fraud_model_classification_report(spark, folder), f"{out}/classification_report")
    write_csv(fraud_threshold_sweep(spark, folder), f"{out}/threshold_sweep")
    write_csv(fraud_feature_importance(spark, folder), f"{out}/feature_importance")
    summary = ev.metrics_summary(_forest_scored(spark, folder))
    write_csv(summary, f"{out}/kpi_summary")
    return summary


CARD_QUALITY_CHECKS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM card_transactions GROUP BY ALL)
SELECT sum(n)::BIGINT AS total_rows, sum(n - 1)::BIGINT AS duplicate_rows,
       sum(CASE WHEN Amount < 0 THEN n ELSE 0 END)::BIGINT AS negative_amounts,
       sum(CASE WHEN Amount < 0 THEN n ELSE 0 END) > 0 AS has_negative_amount,
       count(DISTINCT Class) AS label_values, count(DISTINCT Class) = 2 AS label_is_binary,
       sum(CASE WHEN Class = 1 THEN n ELSE 0 END)::BIGINT AS positives
FROM g
"""

CARD_DEDUPLICATE_SQL = "SELECT DISTINCT * FROM card_transactions"

CARD_CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT Class, count(*) AS rows FROM (SELECT DISTINCT * FROM card_transactions) d GROUP BY Class)
SELECT Class, rows, 100.0::DOUBLE * rows / sum(rows) OVER ()::DOUBLE AS pct FROM c
"""

CARD_AMOUNT_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_transactions),
r0 AS (SELECT Class, min(Amount) AS lo0, max(Amount) AS hi0, count(*) AS class_rows FROM d GROUP BY Class),
r AS (SELECT Class, class_rows, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 50.0 AS w FROM r),
k0 AS (SELECT d.Class, rw.lo, rw.w, d.Amount AS x, floor((d.Amount - rw.lo) / rw.w) + 1 AS k0 FROM d JOIN rw USING (Class)),
k AS (SELECT Class, least(greatest(CASE WHEN x < lo + (k0 - 1) * w THEN k0 - 1 WHEN x >= lo + k0 * w THEN k0 + 1 ELSE k0 END, 1), 50)
             AS bin FROM k0),
c AS (SELECT Class, CAST(bin AS INTEGER) AS bin, count(*) AS cnt FROM k GROUP BY ALL),
g AS (SELECT rw.*, CAST(b.bin AS INTEGER) AS bin FROM rw, range(1, 51) b(bin))
SELECT g.Class, g.bin, g.lo + (g.bin - 1) * g.w AS bin_start, g.lo + g.bin * g.w AS bin_end,
       COALESCE(c.cnt, 0) AS count, COALESCE(c.cnt, 0) / (g.class_rows * g.w) AS density
FROM g LEFT JOIN c ON c.Class = g.Class AND c.bin = g.bin
"""


def fraud_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the card feed has moved from the history that the fraud model learned from."""
    return drift.feature_drift(read_table(spark, folder, "card_history"), read_table(spark, folder, "card_transactions"), CARD_FEATURES)


FRAUD_FEATURE_DRIFT_SQL = """
WITH h AS (SELECT DISTINCT * FROM card_history), f AS (SELECT DISTINCT * FROM card_transactions),
v AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, \"{c}\"::DOUBLE AS x, 1 AS h, 0 AS f FROM h UNION ALL SELECT '{c}', \"{c}\"::DOUBLE, 0, 1 FROM f" for c in CARD_FEATURES
) + """),
g AS (SELECT feature, x, sum(h) AS h, sum(f) AS f FROM v GROUP BY 1, 2),
s AS (SELECT *, sum(h) OVER w / sum(h) OVER (PARTITION BY feature) - sum(f) OVER w / sum(f) OVER (PARTITION BY feature) AS d
      FROM g WINDOW w AS (PARTITION BY feature ORDER BY x))
SELECT feature, m.history_median, m.feed_median, max(abs(d))::DOUBLE AS ks_distance
FROM s JOIN (SELECT feature, median(x) FILTER (WHERE h = 1) AS history_median, median(x) FILTER (WHERE f = 1) AS feed_median FROM v GROUP BY 1) m USING (feature)
GROUP BY ALL
"""
