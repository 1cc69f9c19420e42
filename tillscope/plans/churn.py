"""Telecom churn: exploration reports and the boosted-tree churn model job over ``subscribers``.

Model flow: parse TotalCharges (dropping blanks), label = Churn 'Yes', one-hot encode the text
columns (every level but the alphabetically first), seeded stratified 80/20 split, positives
weighted by negatives / positives, 300 boosted trees of depth 4 at rate 0.05.  The encoded and
split table and the held-out scores are checkpointed once; the fitted model is saved for later jobs.
"""

from __future__ import annotations

import logging
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import fixed, pct
from tillscope.operators import evaluation as ev
from tillscope.operators import features as fe
from tillscope.operators import models as mdl
from tillscope.operators import profiling as pr
from tillscope.operators import quality as q
from tillscope.operators.ranking import attach_row
from tillscope.session import cut_lineage, scratch_path
from tillscope.sources import read_table, table_stamp, write_csv
from tillscope.sources.schemas import SUBSCRIBERS

log = logging.getLogger(__name__)

KEY = "customerID"
SEED = 42
GROUP_DIMENSIONS = ["Contract", "InternetService", "SeniorCitizen"]
TENURE_EDGES = [0, 6, 12, 24, 72]
TENURE_BANDS = ["0-6 months", "6-12 months", "1-2 years", "2+ years"]
NUMERIC_SUMMARY = ["SeniorCitizen", "tenure", "MonthlyCharges"]
ROUNDS, DEPTH, STEP = 300, 4, 0.05
TEXT_FEATURES = [
    f.name for f in SUBSCRIBERS.fields if f.dataType.simpleString() == "string" and f.name not in (KEY, "Churn", "TotalCharges")
]


def churned() -> F.Column:
    """A subscriber churned when Churn is exactly 'Yes'."""
    return F.col("Churn") == "Yes"


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw subscribers with the declared schema."""
    return read_table(spark, folder, "subscribers")


def clean_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers whose TotalCharges parses as a number (as double); others are dropped."""
    return q.coerce_numeric(subscribers(spark, folder), "TotalCharges")


# ---------------------------------------------------------------- exploration

def subscribers_total_charges_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean subscribers; logs rows dropped and the churn rate of kept rows."""
    raw, clean = subscribers(spark, folder), clean_subscribers(spark, folder)
    stats = raw.agg(F.count(F.lit(1)).alias("n")).first()
    kept = clean.agg(F.count(F.lit(1)).alias("n"), F.avg(F.when(churned(), 1.0).otherwise(0.0)).alias("rate")).first()
    log.info("TotalCharges: %d rows dropped; churn rate of kept rows %.4f", stats["n"] - kept["n"], kept["rate"] or 0.0)
    return clean


def subscribers_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and column types of the subscribers table."""
    return pr.table_overview(subscribers(spark, folder))


def subscribers_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column (blank text not counted as missing)."""
    return pr.missing_counts(subscribers(spark, folder), blank_as_null=False)


def subscribers_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numeric summary of SeniorCitizen, tenure and MonthlyCharges."""
    return pr.describe_numeric(subscribers(spark, folder), NUMERIC_SUMMARY)


def subscribers_describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric summary with sketch-based quartiles (for very large tables)."""
    return pr.describe_numeric(subscribers(spark, folder), NUMERIC_SUMMARY, approximate=True)


def churn_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and percent per Churn value."""
    return q.class_distribution(subscribers(spark, folder), "Churn", "customers")


def churn_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate by contract, internet service and senior flag."""
    return pr.rate_by_group(subscribers(spark, folder), GROUP_DIMENSIONS, churned())


def churn_rate_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per right-closed tenure band; all four bands present."""
    return pr.rate_by_band(subscribers(spark, folder), "tenure", TENURE_EDGES, TENURE_BANDS, churned())


def churn_findings(df: DataFrame) -> DataFrame:
    """Overall churn, churn by contract / internet / senior flag, and by tenure band, in one table."""
    overall = df.agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(churned(), 1)).alias("churned")
    ).select(F.lit("overall").alias("dimension"), F.lit("all").alias("level"), "customers", "churned",
             pct("churned", "customers").alias("churn_rate_pct"))
    groups = pr.rate_by_group(df, GROUP_DIMENSIONS, churned())
    bands = pr.rate_by_band(df, "tenure", TENURE_EDGES, TENURE_BANDS, churned()).select(
        F.lit("tenure_band").alias("dimension"), F.col("tenure_band").alias("level"), "customers", "churned",
        "churn_rate_pct",
    )
    return overall.unionByName(groups).unionByName(bands)


def churn_exploration_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exploration job: writes overview, missing values, numeric summary, class distribution and the
    findings table; returns the findings."""
    out = out or scratch_path(spark, "churn_exploration")
    raw = subscribers(spark, folder)
    write_csv(pr.table_overview(raw), f"{out}/overview")
    write_csv(pr.head_rows(raw, KEY, 5), f"{out}/first_rows")
    write_csv(pr.missing_counts(raw), f"{out}/missing_counts")
    write_csv(pr.describe_numeric(raw, NUMERIC_SUMMARY), f"{out}/numeric_summary")
    write_csv(q.class_distribution(raw, "Churn", "customers"), f"{out}/class_distribution")
    findings = churn_findings(raw)
    write_csv(findings, f"{out}/findings")
    return findings


# ---------------------------------------------------------------- model

def encoded_subscribers(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Clean subscribers as ``customerID``, ``label``, ``split`` and model features; checkpointed once."""
    return _encoded(spark, folder, table_stamp(spark, folder, "subscribers"))


@lru_cache(maxsize=8)
def _encoded(spark: SparkSession, folder: str, stamp: tuple) -> tuple[DataFrame, list[str]]:
    clean = clean_subscribers(spark, folder).withColumn("label", F.when(churned(), 1).otherwise(0))
    base = clean.drop("Churn")
    numeric = [c for c in base.columns if c not in TEXT_FEATURES and c not in (KEY, "label")]
    levels = fe.one_hot_levels(base, TEXT_FEATURES)
    encoded, flags = fe.one_hot_encode(base, TEXT_FEATURES, levels)
    split = fe.stratified_split(encoded, "label", 0.2, SEED, key_cols=[KEY])
    return cut_lineage(split), numeric + flags


def churn_model(spark: SparkSession, folder: str) -> mdl.BoostedTrees:
    """The boosted-tree churn model, trained once per table version and saved for later scoring."""

    def fit() -> mdl.BoostedTrees:
        data, feats = encoded_subscribers(spark, folder)
        weights = fe.class_weights(data, "label").select(
            "label", F.when(F.col("label") == 1, F.col("pos_weight_ratio")).otherwise(F.lit(1.0)).alias("weight")
        )
        train = fe.with_weights(data.filter(F.col("split") == "train"), weights, "label")
        return mdl.train_boosted_trees(train, feats, "label", "weight", ROUNDS, DEPTH, STEP)

    stamp = table_stamp(spark, folder, "subscribers")[1:]
    return mdl.fitted_once(spark, "churn-second-order-trees", (stamp, ROUNDS, DEPTH, STEP, SEED), fit, mdl.BoostedTrees)


def churn_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out subscribers with churn probability ``score`` and the 0.50 decision, checkpointed."""
    return _scored(spark, folder, table_stamp(spark, folder, "subscribers"))


@lru_cache(maxsize=8)
def _scored(spark: SparkSession, folder: str, stamp: tuple) -> DataFrame:
    data, _ = _encoded(spark, folder, stamp)
    return cut_lineage(mdl.score(churn_model(spark, folder), data.filter(F.col("split") == "test"), 0.5))


def churn_importance(spark: SparkSession, folder: str) -> DataFrame:
    """All model features with their importance."""
    _, feats = encoded_subscribers(spark, folder)
    return mdl.feature_importance(spark, churn_model(spark, folder), feats)


def churn_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean subscriber's label and seeded stratified split."""
    data, _ = encoded_subscribers(spark, folder)
    return data.select(KEY, F.col("label").cast("int"), "split")


def churn_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Training label counts and the positive-class weight negatives / positives."""
    data, _ = encoded_subscribers(spark, folder)
    train = data.filter(F.col("split") == "train")
    agg = train.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("train_positives"),
        F.count(F.when(F.col("label") == 0, 1)).alias("train_negatives"),
    )
    return agg.withColumn(
        "scale_pos_weight", F.try_divide(F.col("train_negatives").cast("double"), F.col("train_positives").cast("double"))
    )


def train_churn_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ROC-AUC, recall and precision of the boosted-tree model."""
    kpis = ev.classifier_kpis(churn_test_scores(spark, folder), 0.5)
    return kpis.select(
        F.lit("boosted_trees").alias("model"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("test_positives"),
        "roc_auc", "recall", "precision",
    )


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out subscriber: label, churn probability and the 0.50 decision."""
    return churn_test_scores(spark, folder).select(KEY, F.col("label").cast("int"), "score", "predicted")


def churn_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of churn scores at 0.10..0.89 with the F1-best row marked."""
    sweep = ev.threshold_sweep(churn_test_scores(spark, folder))
    return ev.mark_best(sweep).select("threshold", "precision", "recall", "f1", "is_best")


def churn_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Top 12 churn drivers by importance."""
    return mdl.top_features(churn_importance(spark, folder), 12)


def churn_contract_importance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total importance held by the contract-type flags."""
    return mdl.importance_share(churn_importance(spark, folder), "Contract").select(F.col("share").alias("contract_share"))


def churn_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Five score-quintile tiers of held-out subscribers with the actual churn rate in each."""
    return ev.risk_tiers(churn_test_scores(spark, folder), names=("customers", "churned", "churn_rate_pct"))


def churn_targeting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all current subscribers with the saved churn model and put them into five risk tiers.

    Subscribers without a valid TotalCharges can't be scored; they are listed with NULL score and tier.
    """
    model = churn_model(spark, folder)
    current = subscribers(spark, folder).filter(~F.coalesce(churned(), F.lit(False)))
    current = current.withColumns({"TotalCharges": q.parsed_number("TotalCharges"), "_contract": F.col("Contract")})
    flags = model.features
    levels = {c: [flag[len(c) + 1 :] for flag in flags if flag.startswith(f"{c}_")] for c in TEXT_FEATURES}
    encoded, _ = fe.one_hot_encode(current.filter(F.col("TotalCharges").isNotNull()), TEXT_FEATURES, levels, drop_first=False)
    columns = [KEY, F.col("_contract").alias("Contract"), "MonthlyCharges"]
    scored = cut_lineage(mdl.score(model, encoded).select(*columns, "score"))
    return ev.with_risk_tier(scored).unionByName(
        current.filter(F.col("TotalCharges").isNull()).select(*columns), allowMissingColumns=True
    )


def churn_metrics_summary(scored: DataFrame, importance: DataFrame, tiers: DataFrame) -> DataFrame:
    """Nine formatted (Metric, Value) rows: AUC, recall / precision at 0.50 and at the F1-best
    threshold, contract importance share, and churn in the top and bottom risk tiers."""
    at50 = ev.classifier_kpis(scored, 0.5).select("roc_auc", F.col("recall").alias("r50"), F.col("precision").alias("p50"))
    best = ev.best_threshold(ev.threshold_sweep(scored)).select(
        F.col("threshold").alias("bt"), F.col("recall").alias("br"), F.col("precision").alias("bp")
    )
    share = mdl.importance_share(importance, "Contract")
    tier_rates = tiers.agg(
        F.max(F.when(F.col("tier_order") == 5, F.col("churn_rate_pct"))).alias("high"),
        F.max(F.when(F.col("tier_order") == 1, F.col("churn_rate_pct"))).alias("low"),
    )
    row = attach_row(attach_row(attach_row(at50, best), share), tier_rates)

    def pct1(c: F.Column) -> F.Column:
        return F.concat(F.format_string("%.1f", c * 100.0), F.lit("%"))

    rows = [
        ("ROC-AUC", fixed("roc_auc", 3)),
        ("Recall@0.50", pct1(F.col("r50"))),
        ("Precision@0.50", pct1(F.col("p50"))),
        ("F1-opt threshold", fixed("bt", 2)),
        ("Recall@F1-opt", pct1(F.col("br"))),
        ("Precision@F1-opt", pct1(F.col("bp"))),
        ("Contract importance share", pct1(F.col("share"))),
        ("High-tier churn", pct1(F.col("high") / 100.0)),
        ("Low-tier churn", pct1(F.col("low") / 100.0)),
    ]
    return row.select(F.explode(F.array(*[F.struct(F.lit(k).alias("Metric"), v.alias("Value")) for k, v in rows]))).select("col.*")


def churn_model_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """End-to-end churn model job; writes its tables and returns the nine-line metrics summary."""
    out = out or scratch_path(spark, "churn_model_job")
    subscribers_total_charges_clean(spark, folder)
    write_csv(pr.rate_by_group(subscribers(spark, folder), ["Contract"], churned()), f"{out}/churn_by_contract")
    scored = churn_test_scores(spark, folder)
    write_csv(ev.mark_best(ev.threshold_sweep(scored)), f"{out}/threshold_sweep")
    importance = churn_importance(spark, folder)
    write_csv(mdl.top_features(importance, 12), f"{out}/feature_importance")
    tiers = churn_risk_tiers(spark, folder)
    write_csv(tiers, f"{out}/risk_tiers")
    summary = churn_metrics_summary(scored, importance, tiers)
    write_csv(summary, f"{out}/metrics_summary")
    return summary


SUBSCRIBERS_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM subscribers) AS total_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'subscribers') AS INTEGER) AS total_columns
FROM information_schema.columns WHERE table_name = 'subscribers'
"""

CHURN_CLASS_DISTRIBUTION_SQL = """
SELECT Churn, count(*) AS customers, 100.0::DOUBLE * count(*) / sum(count(*)) OVER ()::DOUBLE AS pct
FROM subscribers GROUP BY Churn
"""

CHURN_RATE_BY_GROUP_SQL = """
WITH l AS (SELECT 'Contract' AS dimension, Contract AS level, Churn FROM subscribers
           UNION ALL SELECT 'InternetService', InternetService, Churn FROM subscribers
           UNION ALL SELECT 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR), Churn FROM subscribers)
SELECT dimension, level, count(*) AS customers, count(CASE WHEN Churn = 'Yes' THEN 1 END) AS churned,
       100.0::DOUBLE * count(CASE WHEN Churn = 'Yes' THEN 1 END) / count(*)::DOUBLE AS churn_rate_pct
FROM l GROUP BY dimension, level
"""

CHURN_RATE_BY_TENURE_BAND_SQL = """
WITH b AS (SELECT * FROM (VALUES ('0-6 months', 1, 0, 6), ('6-12 months', 2, 6, 12), ('1-2 years', 3, 12, 24),
                                 ('2+ years', 4, 24, 72)) v(tenure_band, band_order, lo, hi))
SELECT b.tenure_band, CAST(b.band_order AS INTEGER) AS band_order, count(s.tenure) AS customers,
       count(CASE WHEN s.Churn = 'Yes' THEN 1 END) AS churned,
       100.0::DOUBLE * count(CASE WHEN s.Churn = 'Yes' THEN 1 END) / NULLIF(count(s.tenure), 0)::DOUBLE AS churn_rate_pct
FROM b LEFT JOIN subscribers s ON s.tenure > b.lo AND s.tenure <= b.hi
GROUP BY b.tenure_band, b.band_order
"""

SUBSCRIBERS_DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
       min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM subscribers"""
    for c in NUMERIC_SUMMARY
)

_TEXT_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

SUBSCRIBERS_TOTAL_CHARGES_CLEAN_SQL = f"""
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService,
       OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
       PaperlessBilling, PaymentMethod, MonthlyCharges, CAST(trim(TotalCharges) AS DOUBLE) AS TotalCharges, Churn
FROM subscribers WHERE regexp_full_match(TotalCharges, '{_TEXT_NUMBER}')
"""

SUBSCRIBERS_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + ") AS missing FROM subscribers"
    for f in SUBSCRIBERS.fields
)

CHURN_EXPLORATION_JOB_SQL = f"""
SELECT 'overall' AS dimension, 'all' AS level, count(*) AS customers, count(CASE WHEN Churn = 'Yes' THEN 1 END) AS churned,
       100.0::DOUBLE * count(CASE WHEN Churn = 'Yes' THEN 1 END) / NULLIF(count(*), 0)::DOUBLE AS churn_rate_pct
FROM subscribers
UNION ALL SELECT * FROM ({CHURN_RATE_BY_GROUP_SQL})
UNION ALL SELECT 'tenure_band', tenure_band, customers, churned, churn_rate_pct FROM ({CHURN_RATE_BY_TENURE_BAND_SQL})
"""
