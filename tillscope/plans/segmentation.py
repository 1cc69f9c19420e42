"""Retail customer segmentation job and its parts over ``invoice_lines``.

Flow: clean lines, RFM per customer, log and standardise, sweep k = 2..10 (diagnostic; k stays 5),
k-means with k = 5 (best of 10 seeded starts), name the clusters, project on two principal
components, profile the named segments.  The scaled features are checkpointed once and the fitted
model is kept per input version (location, modification time, size) for every report that needs it.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, reduce

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import baskets, lifetimes
from tillscope.operators import segmentation as seg
from tillscope.session import cut_lineage, scratch_path
from tillscope.functions import as_timestamp, ntz_literal
from tillscope.operators.ranking import scalars
from tillscope.operators.silhouette_tree import bounded_silhouette
from tillscope.sources import read_table, table_stamp, write_csv, write_table

log = logging.getLogger(__name__)

K, STARTS, SEED, MAX_ITER = 5, 10, 42, 300
SWEEP_KS = list(range(2, 11))
SAMPLE_SIZE = 4000
MIGRATION_SNAPSHOT = "2025-06-01"
#: What the marketing team does with each segment.
ACTIONS = {
    "Champions": "Thank them first: invite to previews and ask for reviews.",
    "Loyal Customers": "Suggest matching products on each order.",
    "Potential Loyalists": "Offer free delivery on the next two orders.",
    "New / One-Time Buyers": "Send a welcome series that ends with a small voucher.",
    "At Risk / Churned": "Ask why they stopped and make one time-limited offer.",
}


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean invoice lines with revenue."""
    return seg.clean_invoice_lines(read_table(spark, folder, "invoice_lines"))


def rfm(spark: SparkSession, folder: str) -> DataFrame:
    """RFM per customer."""
    return seg.rfm_features(clean_lines(spark, folder))


def scaled_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and scaled RFM per customer, checkpointed once per table folder."""
    return _scaled(spark, folder, table_stamp(spark, folder, "invoice_lines"))


@lru_cache(maxsize=8)
def _scaled(spark: SparkSession, folder: str, stamp: tuple) -> DataFrame:
    raw = rfm(spark, folder)
    return cut_lineage(raw.join(seg.log_standardize(raw), "customer_id"))


def kmeans_model(spark: SparkSession, folder: str, k: int = K) -> KMeansModel:
    """Best-of-10 k-means model of the scaled features (kept per input version and k)."""
    return _fitted(spark, folder, table_stamp(spark, folder, "invoice_lines"), k)


@lru_cache(maxsize=32)
def _fitted(spark: SparkSession, folder: str, stamp: tuple, k: int) -> KMeansModel:
    return seg.best_kmeans(_scaled(spark, folder, stamp).select("customer_id", *seg.SCALED), k, STARTS, SEED, MAX_ITER)


def clustered(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Scaled features with the renumbered cluster of each customer."""
    scaled = scaled_rfm(spark, folder).select("customer_id", *seg.SCALED)
    return seg.assign_clusters(scaled, kmeans_model(spark, folder, k))


def labelled_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: cluster, raw RFM and segment label."""
    raw = scaled_rfm(spark, folder).select("customer_id", *seg.RFM)
    customers = clustered(spark, folder).select("customer_id", "cluster").join(raw, "customer_id")
    labels = seg.label_clusters(customers)
    return customers.join(F.broadcast(labels), "cluster").select("customer_id", "cluster", *seg.RFM, "label")


def segments_at(spark: SparkSession, folder: str, snapshot: str) -> DataFrame:
    """Segment of each customer with clean lines before ``snapshot``, using the full-history segment
    definitions: the same scaling statistics, k-means centres and cluster names."""
    full = rfm(spark, folder)
    lines = clean_lines(spark, folder).filter(F.col("invoice_date") < ntz_literal(as_timestamp(snapshot)))
    scaled = seg.apply_scaling(seg.rfm_features(lines), seg.scaling_stats(full))
    clusters = seg.assign_clusters(scaled, kmeans_model(spark, folder)).select("customer_id", "cluster")
    names = labelled_customers(spark, folder).select("cluster", "label").distinct()
    return clusters.join(F.broadcast(names), "cluster").select("customer_id", "label")


# ---------------------------------------------------------------- reports

def invoice_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean invoice lines; logs rows removed, rows kept and distinct customers."""
    lines = read_table(spark, folder, "invoice_lines")
    clean = seg.clean_invoice_lines(lines)
    total = lines.agg(F.count(F.lit(1))).first()[0]
    kept = clean.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).first()
    log.info("invoice lines: %d removed, %d kept, %d customers", total - kept["n"], kept["n"], kept["c"])
    return clean


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return rfm(spark, folder)


def rfm_log_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Log-transformed, standardised RFM per customer."""
    return seg.log_standardize(rfm(spark, folder))


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster 0..4 per customer (numbered by ascending centroid recency score)."""
    return clustered(spark, folder).select("customer_id", "cluster")


def segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, raw RFM and segment name per customer."""
    return labelled_customers(spark, folder)


def rfm_pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal-component scores per customer with explained-variance ratios."""
    return seg.pca_projection(scaled_rfm(spark, folder).select("customer_id", *seg.SCALED))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the five named segments, also written as one CSV file."""
    profiles = seg.segment_profiles(labelled_customers(spark, folder), ACTIONS)
    write_csv(profiles, scratch_path(spark, "segment_profiles"))
    return profiles


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the five segments (every customer counts)."""
    return seg.silhouette(clustered(spark, folder)).select(
        F.lit(K).alias("k"), F.lit("euclidean").alias("metric"), "silhouette"
    )


def segment_silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette estimated from a seeded sample of at most 4,000 customers."""
    return seg.silhouette(clustered(spark, folder), sample_size=SAMPLE_SIZE, seed=SEED).select(
        F.lit(K).alias("k"), F.lit("euclidean").alias("metric"), "silhouette", "sample_size"
    )


def segment_silhouette_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of all customers with bounds on the exact value, for customer counts where all pairs are too many."""
    return bounded_silhouette(clustered(spark, folder), seg.SCALED).select(F.lit(K).alias("k"), F.lit("euclidean").alias("metric"), "*")


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia and exact mean silhouette for k = 2..10 (diagnostic; the chosen k stays 5).

    The models for all k are fitted as concurrent Spark jobs (each itself best of 10 starts), and one pass
    over the distances between customers serves all of them.
    """
    scaled = scaled_rfm(spark, folder).select("customer_id", *seg.SCALED)
    with ThreadPoolExecutor(max_workers=3) as pool:
        models = list(pool.map(lambda k: kmeans_model(spark, folder, k), SWEEP_KS))
    for k, model in zip(SWEEP_KS, models):
        scaled = seg.assign_clusters(scaled, model, str(k))
    scaled = cut_lineage(scaled)
    inertias = [seg.inertia(scaled.select(*seg.SCALED, F.col(str(k)).alias("cluster"))).select(F.lit(k).alias("k"), "inertia") for k in SWEEP_KS]
    silhouettes = cut_lineage(seg.silhouettes(scaled, [str(k) for k in SWEEP_KS]))
    return reduce(DataFrame.unionByName, inertias).join(silhouettes, F.col("k") == F.col("clustering").cast("int")).select(
        "k", "inertia", "silhouette", (F.col("k") == K).alias("chosen")
    )


def rfm_segment_migration(spark: SparkSession, folder: str, snapshot: str = MIGRATION_SNAPSHOT) -> DataFrame:
    """Flow of customers between segments from an earlier snapshot to the full history.

    Segments at the snapshot use RFM over the lines before it, scaled and clustered with the
    full-history definitions, so a segment means the same at both dates.
    """
    return seg.segment_flows(segments_at(spark, folder, snapshot), labelled_customers(spark, folder))


def segmentation_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """End-to-end segmentation job; writes the k sweep, per-customer segments with PCA scores and the
    profiles, and returns the profiles."""
    out = out or scratch_path(spark, "segmentation_job")
    invoice_lines_clean(spark, folder)
    write_csv(kmeans_sweep(spark, folder), f"{out}/kmeans_sweep")
    customers = labelled_customers(spark, folder).join(rfm_pca_projection(spark, folder), "customer_id")
    write_csv(customers, f"{out}/customers_with_segments", single_file=False)
    profiles = seg.segment_profiles(labelled_customers(spark, folder), ACTIONS)
    write_csv(profiles, f"{out}/segment_profiles")
    return profiles


_CLEAN = """
  SELECT *, CAST(quantity * price AS DOUBLE) AS revenue FROM invoice_lines
  WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0 AND NOT starts_with(invoice, 'C')"""

INVOICE_LINES_CLEAN_SQL = _CLEAN

_RFM = f"""
  WITH c AS ({_CLEAN}),
  s AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM c)
  SELECT customer_id, CAST(floor(epoch(s.snapshot - max(invoice_date)) / 86400) AS INTEGER) AS recency,
         count(DISTINCT invoice) AS frequency, CAST(sum(quantity * CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS monetary
  FROM c, s GROUP BY customer_id, s.snapshot"""

RFM_FEATURES_SQL = _RFM

RFM_LOG_STANDARDIZED_SQL = f"""
WITH r AS ({_RFM}),
l AS (SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m FROM r),
s AS (SELECT avg(r) AS mr, avg(f) AS mf, avg(m) AS mm, stddev_pop(r) AS sr, stddev_pop(f) AS sf, stddev_pop(m) AS sm FROM l)
SELECT customer_id, (r - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS r_scaled,
       (f - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS f_scaled, (m - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS m_scaled
FROM l, s
"""


def product_affinity(spark: SparkSession, folder: str, min_pct: float = 1) -> DataFrame:
    """Products bought together on at least ``min_pct`` percent of invoices, with confidence and lift."""
    return baskets.product_affinity(clean_lines(spark, folder), min_pct)


PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT invoice, stock_code FROM invoice_lines
           WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0 AND NOT starts_with(invoice, 'C')),
n AS (SELECT count(DISTINCT invoice) AS total FROM b),
s AS (SELECT stock_code, count(*) AS n FROM b GROUP BY stock_code),
p AS (SELECT x.stock_code AS a, y.stock_code AS b, count(*) AS n FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code < y.stock_code
      GROUP BY ALL)
SELECT p.a AS stock_code_a, p.b AS stock_code_b, p.n AS baskets_together, sa.n AS baskets_a, sb.n AS baskets_b,
       p.n / sa.n AS confidence_a_to_b, p.n / sb.n AS confidence_b_to_a, p.n * total / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.stock_code = p.a JOIN s sb ON sb.stock_code = p.b, n WHERE 100 * p.n >= total
"""


def customer_lifetime_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long the customers of each monthly cohort keep buying."""
    return lifetimes.lifetime_curve(invoice_lines_clean(spark, folder))


def customer_purchase_forecast_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each customer's expected purchases in the next 90 days; return a forecast of the last 90 days known
    next to what was bought then."""
    bought = cut_lineage(lifetimes.purchases(invoice_lines_clean(spark, folder)))
    latest = scalars(bought.agg(F.max("bought_at").alias("latest")))["latest"]
    write_table(lifetimes.purchase_forecast(bought, latest).drop("later"), out or scratch_path(spark, "purchase_forecast"))
    proof = lifetimes.purchase_forecast(bought, latest - F.make_dt_interval(F.lit(90)))
    return proof.withColumnRenamed("later", "actual_purchases")


CUSTOMER_LIFETIME_CURVE_SQL = """
WITH l AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0
           AND NOT starts_with(invoice, 'C')),
c AS (SELECT customer_id, min(invoice_date) AS first, max(invoice_date) AS last FROM l GROUP BY 1),
e AS (SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month,
             CAST(floor((epoch_us(last) - epoch_us(first)) / 86400000000.0) AS INTEGER) AS lifetime_days,
             (SELECT max(invoice_date) FROM l) > last + INTERVAL 90 DAY AS stopped FROM c),
g AS (SELECT cohort_month, lifetime_days, count(*) AS n, count(*) FILTER (WHERE stopped) AS stopped FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY cohort_month ORDER BY lifetime_days DESC) AS BIGINT) AS at_risk FROM g)
SELECT cohort_month, lifetime_days, at_risk, stopped,
       100 * product(1 - stopped::DOUBLE / at_risk) OVER (PARTITION BY cohort_month ORDER BY lifetime_days) AS still_buying_pct
FROM r WHERE stopped > 0
"""
