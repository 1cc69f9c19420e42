"""Online-shop reports over a folder of Parquet tables, with DuckDB reference SQL for each.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the tables registered as views
under their own names; the tests run both and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import attribution, commerce, experiments, reviews, shop_quality
from tillscope.operators import order_master as om
from tillscope.plans.sqltext import div, money, pct, rhe, rhu
from tillscope.session import scratch_path
from tillscope.sources import publish_csv, read_table, read_tables, table_counts, write_csv, write_table
from tillscope.sources.schemas import SHOP_TABLES

log = logging.getLogger(__name__)

FUNNEL_AS_OF = "2026-07-01"
WEEKLY_AS_OF = "2026-01-01"
TEST_NAME = "checkout_redesign"


# ---------------------------------------------------------------- funnel and abandonment

def conversion_funnel_report(spark: SparkSession, folder: str, as_of: str = FUNNEL_AS_OF) -> DataFrame:
    """Per-channel conversion funnel over the three months before ``as_of``."""
    return commerce.conversion_funnel(read_table(spark, folder, "web_sessions"), as_of, 3)


def conversion_funnel_approx_report(spark: SparkSession, folder: str, as_of: str = FUNNEL_AS_OF) -> DataFrame:
    """Per-channel funnel with sketch-based distinct session counts (for very large session logs)."""
    return commerce.conversion_funnel_approx(read_table(spark, folder, "web_sessions"), as_of, 3)


def cart_abandonment_report(spark: SparkSession, folder: str, as_of: str = FUNNEL_AS_OF) -> DataFrame:
    """Per-channel abandoned cart value over the three months before ``as_of``."""
    return commerce.cart_abandonment(read_table(spark, folder, "web_sessions"), as_of, 3)


_FUNNEL_CORE = f"""
  SELECT acquisition_channel, count(*) AS sessions,
         sum(v)::BIGINT AS product_views, sum(c)::BIGINT AS cart_adds,
         sum(k)::BIGINT AS checkouts, sum(o)::BIGINT AS orders
  FROM (SELECT acquisition_channel, session_id,
               max(CASE WHEN viewed_product = 1 THEN 1 ELSE 0 END) AS v,
               max(CASE WHEN added_to_cart = 1 THEN 1 ELSE 0 END) AS c,
               max(CASE WHEN checkout_started = 1 THEN 1 ELSE 0 END) AS k,
               max(CASE WHEN order_placed = 1 THEN 1 ELSE 0 END) AS o
        FROM web_sessions WHERE session_date >= DATE '2026-04-01'
        GROUP BY acquisition_channel, session_id) s
  GROUP BY acquisition_channel"""

CONVERSION_FUNNEL_SQL = f"""
SELECT acquisition_channel, sessions, product_views, {rhu(pct('product_views', 'sessions'), 2)} AS view_rate_pct,
       cart_adds, {rhu(pct('cart_adds', 'product_views'), 2)} AS cart_rate_pct,
       checkouts, {rhu(pct('checkouts', 'cart_adds'), 2)} AS checkout_rate_pct,
       orders, {rhu(pct('orders', 'sessions'), 2)} AS overall_cvr_pct,
       cart_adds - orders AS cart_abandonment_count
FROM ({_FUNNEL_CORE}) f
"""

CART_ABANDONMENT_SQL = f"""
WITH s AS (SELECT acquisition_channel, COALESCE({money('cart_value')}, 0) AS v,
                  added_to_cart = 1 AS cart, checkout_started = 1 AS chk, order_placed = 1 AS ord
           FROM web_sessions WHERE session_date >= DATE '2026-04-01'),
a AS (SELECT acquisition_channel,
             sum(CASE WHEN cart AND NOT ord THEN v ELSE 0 END) AS rev,
             count(CASE WHEN cart AND NOT ord THEN 1 END) AS abandoned_sessions,
             sum(CASE WHEN cart AND NOT chk THEN v ELSE 0 END) AS pre,
             sum(CASE WHEN chk AND NOT ord THEN v ELSE 0 END) AS at_chk
      FROM s GROUP BY acquisition_channel)
SELECT acquisition_channel, {rhu('rev', 2)} AS total_abandoned_revenue, abandoned_sessions,
       {rhu(div('rev', 'abandoned_sessions'), 2)} AS avg_abandoned_cart_value,
       {rhu('pre', 2)} AS lost_pre_checkout, {rhu('at_chk', 2)} AS lost_at_checkout,
       {rhu('rev * 0.15', 2)} AS recoverable_margin_est
FROM a
"""


# ---------------------------------------------------------------- experiments

def sample_ratio_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-ratio check of the checkout_redesign experiment."""
    return experiments.sample_ratio_check(read_table(spark, folder, "ab_assignments"), TEST_NAME)


def variant_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-variant results of checkout_redesign with a 14-day conversion window."""
    t = read_tables(spark, folder, ["ab_assignments", "shop_orders", "order_items"])
    return experiments.variant_metrics(t["ab_assignments"], t["shop_orders"], t["order_items"], TEST_NAME, 14)


def ztest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Two-proportion z-test of checkout_redesign counting delivered orders at any time."""
    t = read_tables(spark, folder, ["ab_assignments", "shop_orders"])
    return experiments.two_proportion_ztest(t["ab_assignments"], t["shop_orders"], TEST_NAME, None)


def ztest_14d_report(spark: SparkSession, folder: str) -> DataFrame:
    """Two-proportion z-test of checkout_redesign counting delivered orders within 14 days."""
    t = read_tables(spark, folder, ["ab_assignments", "shop_orders"])
    return experiments.two_proportion_ztest(t["ab_assignments"], t["shop_orders"], TEST_NAME, 14)


SAMPLE_RATIO_SQL = f"""
WITH v AS (SELECT test_variant, count(DISTINCT user_id) AS users_assigned
           FROM ab_assignments WHERE test_name = 'checkout_redesign' GROUP BY test_variant)
SELECT test_variant, users_assigned, {pct('users_assigned', 'sum(users_assigned) OVER ()')} AS pct_of_total,
       CASE WHEN abs({pct('users_assigned', 'sum(users_assigned) OVER ()')} - 50) > 5
            THEN 'WARNING — Sample Ratio Mismatch' ELSE 'Split OK' END AS split_check
FROM v
"""

_PAIRS_14D = """
  SELECT a.test_variant, a.user_id, o.order_id
  FROM ab_assignments a JOIN shop_orders o
    ON o.customer_id = a.user_id AND o.order_status = 'delivered'
   AND o.order_purchase_timestamp BETWEEN a.assigned_at AND a.assigned_at + INTERVAL 14 DAY
  WHERE a.test_name = 'checkout_redesign'"""

_PAIRS_ANY = """
  SELECT a.test_variant, a.user_id, o.order_id
  FROM ab_assignments a JOIN shop_orders o
    ON o.customer_id = a.user_id AND o.order_status = 'delivered'
  WHERE a.test_name = 'checkout_redesign'"""

VARIANT_METRICS_SQL = f"""
WITH u AS (SELECT test_variant, count(DISTINCT user_id) AS users FROM ab_assignments
           WHERE test_name = 'checkout_redesign' GROUP BY test_variant),
p AS ({_PAIRS_14D}),
l AS (SELECT p.test_variant, p.order_id, {money('i.price')} + {money('i.freight_value')} AS v
      FROM p LEFT JOIN order_items i ON i.order_id = p.order_id),
c AS (SELECT test_variant, count(DISTINCT order_id) AS conversions, sum(v) AS rev, count(v) AS lines
      FROM l GROUP BY test_variant),
j AS (SELECT u.test_variant, u.users, COALESCE(c.conversions, 0) AS conversions, c.rev, c.lines,
             {div('COALESCE(c.conversions, 0)', 'u.users')} AS rate
      FROM u LEFT JOIN c USING (test_variant))
SELECT test_variant, users, conversions, {rhu('rate * 100', 4)} AS conversion_rate_pct,
       {rhu(div('rev', 'lines'), 2)} AS avg_order_value, {rhu('rev', 2)} AS total_revenue,
       {rhu('100.0::DOUBLE * (rate - first_value(rate) OVER (ORDER BY test_variant)) / NULLIF(first_value(rate) OVER (ORDER BY test_variant), 0)', 2)} AS relative_uplift_pct
FROM j
"""


def _ztest_sql(pairs: str) -> str:
    return f"""
WITH u AS (SELECT test_variant, count(DISTINCT user_id) AS n FROM ab_assignments
           WHERE test_name = 'checkout_redesign' AND test_variant IN ('A', 'B') GROUP BY test_variant),
c AS (SELECT test_variant, count(DISTINCT order_id) AS x FROM ({pairs}) p
      WHERE test_variant IN ('A', 'B') GROUP BY test_variant),
w AS (SELECT max(CASE WHEN u.test_variant = 'A' THEN n END)::DOUBLE AS na,
             max(CASE WHEN u.test_variant = 'A' THEN COALESCE(x, 0) END)::DOUBLE AS xa,
             max(CASE WHEN u.test_variant = 'B' THEN n END)::DOUBLE AS nb,
             max(CASE WHEN u.test_variant = 'B' THEN COALESCE(x, 0) END)::DOUBLE AS xb
      FROM u LEFT JOIN c USING (test_variant)),
r AS (SELECT xa / NULLIF(na, 0) AS pa, xb / NULLIF(nb, 0) AS pb, na, nb FROM w),
q AS (SELECT pa, pb, (pa * na + pb * nb) / (na + nb) AS pooled, na, nb FROM r),
z AS (SELECT *, pooled * (1.0::DOUBLE - pooled) * (1.0::DOUBLE / na + 1.0::DOUBLE / nb) AS var FROM q),
zz AS (SELECT *, CASE WHEN var > 0 THEN (pb - pa) / sqrt(var) END AS zs FROM z)
SELECT {rhu('pa * 100', 4)} AS conversion_rate_a_pct, {rhu('pb * 100', 4)} AS conversion_rate_b_pct,
       {rhu('(pb - pa) * 100', 4)} AS absolute_lift_pct, {rhu('pooled', 6)} AS pooled_p,
       {rhu('zs', 4)} AS z_score,
       CASE WHEN abs(zs) >= 1.96 THEN 'Statistically Significant (p < 0.05)'
            ELSE 'Not Significant — Do Not Ship' END AS significance
FROM zz
"""


ZTEST_SQL = _ztest_sql(_PAIRS_ANY)
ZTEST_14D_SQL = _ztest_sql(_PAIRS_14D)


# ---------------------------------------------------------------- customers, cohorts, revenue, sellers

def repeat_purchase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat-purchase rate by channel, counting item lines as orders."""
    t = read_tables(spark, folder, ["buyers", "shop_orders", "order_items"])
    return commerce.repeat_purchase_rate(t["buyers"], t["shop_orders"], t["order_items"], count_lines=True)


def repeat_purchase_by_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat-purchase rate by channel, counting distinct delivered orders."""
    t = read_tables(spark, folder, ["buyers", "shop_orders", "order_items"])
    return commerce.repeat_purchase_rate(t["buyers"], t["shop_orders"], t["order_items"], count_lines=False)


def repeat_purchase_overall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overall share of persons with two or more delivered orders."""
    t = read_tables(spark, folder, ["shop_orders", "buyers", "order_items"])
    return commerce.repeat_purchase_overall(t["shop_orders"], t["buyers"], t["order_items"])


def cohort_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts keyed by the order's customer id."""
    return commerce.cohort_retention(read_table(spark, folder, "shop_orders"))


def cohort_retention_by_person_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts keyed by the person (customer_unique_id)."""
    t = read_tables(spark, folder, ["shop_orders", "buyers"])
    return commerce.cohort_retention(t["shop_orders"], t["buyers"], key="customer_unique_id")


def weekly_revenue_report(spark: SparkSession, folder: str, as_of: str = WEEKLY_AS_OF) -> DataFrame:
    """Weekly delivered revenue over the six months before ``as_of``."""
    t = read_tables(spark, folder, ["shop_orders", "order_items"])
    return commerce.weekly_revenue(t["shop_orders"], t["order_items"], as_of, 6)


def seller_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seller scorecard weighing item line x review rows (sellers with 10+ orders)."""
    t = read_tables(spark, folder, ["order_items", "shop_orders", "order_reviews"])
    return commerce.seller_delivery(t["order_items"], t["shop_orders"], t["order_reviews"], 10, per_order=False)


def seller_delivery_by_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seller scorecard counting each order once per seller (sellers with 10+ orders)."""
    t = read_tables(spark, folder, ["order_items", "shop_orders", "order_reviews"])
    return commerce.seller_delivery(t["order_items"], t["shop_orders"], t["order_reviews"], 10, per_order=True)


def _repeat_sql(order_count: str) -> str:
    return f"""
WITH l AS (SELECT b.customer_id, b.acquisition_channel, o.order_id,
                  {money('i.price')} + {money('i.freight_value')} AS v
           FROM buyers b JOIN shop_orders o ON o.customer_id = b.customer_id AND o.order_status = 'delivered'
           JOIN order_items i ON i.order_id = o.order_id),
c AS (SELECT customer_id, acquisition_channel, sum(v) AS spend, {order_count} AS n
      FROM l GROUP BY customer_id, acquisition_channel),
a AS (SELECT acquisition_channel, count(*) AS total_customers, count(CASE WHEN n >= 2 THEN 1 END) AS repeat_customers,
             avg(spend) AS ltv, avg(CASE WHEN n >= 2 THEN spend END) AS rltv
      FROM c GROUP BY acquisition_channel)
SELECT acquisition_channel, total_customers, repeat_customers,
       {rhu(pct('repeat_customers', 'total_customers'), 2)} AS repeat_purchase_rate_pct,
       {rhu('ltv', 2)} AS avg_customer_ltv, {rhu('rltv', 2)} AS repeat_customer_ltv
FROM a
"""


REPEAT_PURCHASE_SQL = _repeat_sql("count(*)")
REPEAT_PURCHASE_BY_ORDER_SQL = _repeat_sql("count(DISTINCT order_id)")

REPEAT_PURCHASE_OVERALL_SQL = f"""
WITH t AS (SELECT order_id, sum({money('price')} + {money('freight_value')}) AS v FROM order_items GROUP BY order_id),
o AS (SELECT b.customer_unique_id AS p, o.order_id, t.v
      FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
      LEFT JOIN t ON t.order_id = o.order_id WHERE o.order_status = 'delivered'),
pp AS (SELECT p, count(DISTINCT order_id) AS n, COALESCE(sum(v), 0) AS spend FROM o GROUP BY p),
a AS (SELECT count(*) AS customers, count(CASE WHEN n >= 2 THEN 1 END) AS repeat_customers,
             avg(spend) AS ltv, avg(CASE WHEN n >= 2 THEN spend END) AS rltv FROM pp)
SELECT customers, repeat_customers, {rhu(pct('repeat_customers', 'customers'), 2)} AS repeat_rate_pct,
       {rhu('ltv', 2)} AS avg_ltv, {rhu('rltv', 2)} AS repeat_ltv
FROM a
"""


def _cohort_sql(keyed: str) -> str:
    return f"""
WITH d AS ({keyed}),
f AS (SELECT k, min(m) AS c FROM d GROUP BY k),
cells AS (SELECT f.c AS cohort_month, d.m, count(DISTINCT d.k) AS active FROM d JOIN f USING (k) GROUP BY 1, 2),
sz AS (SELECT c AS cohort_month, count(*) AS n FROM f GROUP BY 1)
SELECT cells.cohort_month, sz.n AS cohort_customers,
       CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS INTEGER) AS months_since_acquisition,
       active AS active_customers, {rhu(pct('active', 'n'), 2)} AS retention_rate_pct
FROM cells JOIN sz USING (cohort_month)
"""


COHORT_RETENTION_SQL = _cohort_sql(
    "SELECT customer_id AS k, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m "
    "FROM shop_orders WHERE order_status = 'delivered'"
)
COHORT_RETENTION_BY_PERSON_SQL = _cohort_sql(
    "SELECT b.customer_unique_id AS k, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m "
    "FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id WHERE o.order_status = 'delivered'"
)

WEEKLY_REVENUE_SQL = f"""
WITH l AS (SELECT CAST(date_trunc('week', o.order_purchase_timestamp) AS DATE) AS week_start, o.order_id,
                  o.customer_id, {money('i.price')} + {money('i.freight_value')} AS v
           FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
           WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp >= TIMESTAMP '2025-07-01 00:00:00'),
w AS (SELECT week_start, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
             sum(v) AS rev, count(*) AS lines FROM l GROUP BY week_start),
g AS (SELECT *, lag(rev) OVER (ORDER BY week_start) AS prev FROM w)
SELECT week_start, total_orders, unique_customers, {rhu('rev', 2)} AS gross_revenue,
       {rhu(div('rev', 'lines'), 2)} AS avg_order_value,
       {rhu(pct('rev - prev', 'prev'), 2)} AS wow_revenue_growth_pct
FROM g
"""

_DELIVERED_DATED = """
  SELECT order_id, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days,
         CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END AS on_time
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL"""

SELLER_DELIVERY_SQL = f"""
WITH r AS (SELECT i.seller_id, i.order_id, d.days, d.on_time, rv.review_score
           FROM order_items i JOIN ({_DELIVERED_DATED}) d ON d.order_id = i.order_id
           LEFT JOIN order_reviews rv ON rv.order_id = i.order_id),
a AS (SELECT seller_id, count(DISTINCT order_id) AS total_orders, avg(days) AS d, sum(on_time) AS on_time_deliveries,
             avg(review_score) AS s FROM r GROUP BY seller_id)
SELECT seller_id, total_orders, {rhu('d', 1)} AS avg_delivery_days, CAST(on_time_deliveries AS BIGINT) AS on_time_deliveries,
       {rhu(pct('on_time_deliveries', 'total_orders'), 2)} AS on_time_delivery_pct, {rhu('s', 2)} AS avg_review_score
FROM a WHERE total_orders >= 10
"""

SELLER_DELIVERY_BY_ORDER_SQL = f"""
WITH so AS (SELECT DISTINCT i.seller_id, i.order_id FROM order_items i),
rv AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sn
       FROM (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews) GROUP BY order_id),
r AS (SELECT so.seller_id, so.order_id, d.days, d.on_time, rv.ss, rv.sn
      FROM so JOIN ({_DELIVERED_DATED}) d ON d.order_id = so.order_id LEFT JOIN rv ON rv.order_id = so.order_id),
a AS (SELECT seller_id, count(*) AS total_orders, avg(days) AS d, sum(on_time) AS on_time_deliveries,
             sum(ss) AS ss, sum(sn) AS sn FROM r GROUP BY seller_id)
SELECT seller_id, total_orders, {rhu('d', 1)} AS avg_delivery_days, CAST(on_time_deliveries AS BIGINT) AS on_time_deliveries,
       {rhu(pct('on_time_deliveries', 'total_orders'), 2)} AS on_time_delivery_pct, {rhu(div('ss', 'sn'), 2)} AS avg_review_score
FROM a WHERE total_orders >= 10
"""


# ---------------------------------------------------------------- order master and exports

def _master(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["shop_orders", "buyers", "order_items"])
    return om.order_master(t["shop_orders"], t["buyers"], t["order_items"])


def write_order_master(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Build the order master and write it as Parquet partitioned by purchase month.

    Each run writes a complete new version of the table (readers take the newest finished one), so
    a rerun replaces the previous output for readers without any order appearing twice.  Logs the
    number of delivered orders and distinct persons.  Returns the written version's location.
    """
    out = out or scratch_path(spark, "order_master")
    master = _master(spark, folder).withColumn("order_month", F.date_format("order_purchase_timestamp", "yyyy-MM"))
    out = write_table(master, out, partition_by=["order_month"])
    stats = spark.read.parquet(out).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("persons")
    ).first()
    log.info("order master: %d delivered orders, %d distinct persons", stats["orders"], stats["persons"])
    return out


def read_order_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a written order master back with its columns in their defined order."""
    cols = om.MASTER_ORDER_COLUMNS + om.MASTER_BUYER_COLUMNS + [
        "total_revenue", "total_freight", "item_count", "order_value", "delivered_on_time",
    ]
    return spark.read.parquet(path).select(*cols)


def order_master_report(spark: SparkSession, folder: str) -> DataFrame:
    """The order master, written partitioned by purchase month and read back from that table."""
    return read_order_master(spark, write_order_master(spark, folder))


def cohort_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Wide matrix of distinct persons per cohort and month offset (24 offsets)."""
    return om.cohort_counts(_master(spark, folder), 24)


def retention_matrix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Wide retention matrix, all cohorts and 24 offsets."""
    return om.retention_matrix(_master(spark, folder), 24)


def retention_long_report(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form retention cells written as one CSV with a header; returns the cells."""
    cells = om.retention_long(_master(spark, folder))
    write_csv(cells.orderBy("cohort_month", "months_since_acquisition"), scratch_path(spark, "retention_long"))
    return cells


def order_export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order-level export, written as CSV with a header; returns the rows."""
    rows = om.order_export(_master(spark, folder))
    write_csv(rows, scratch_path(spark, "order_export"), single_file=False)
    return rows


def monthly_kpis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivered-order KPIs (not rounded)."""
    return om.monthly_kpis(_master(spark, folder))


def monthly_revenue_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly KPIs with revenue growth over the previous month present."""
    return om.monthly_revenue_growth(_master(spark, folder))


def commerce_table_counts_report(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Row counts of the six shop tables read by name with declared schemas (Parquet or CSV)."""
    return table_counts(read_tables(spark, folder, SHOP_TABLES, fmt))


def commerce_exports_job(spark: SparkSession, folder: str, out: str | None = None, database: str = "default") -> DataFrame:
    """Reporting export job: count the loaded tables, build the order master once, write three exports.

    The master is written as a Parquet table (partitioned by month) and every export reads that
    table, so the joins run once and a lost executor recomputes from the written table, not from
    the raw inputs.  Each CSV export is a new version, shown by a catalog table of ``database`` that reporting
    tools read under one name: ``shop_order_export``, ``shop_cohort_retention`` and ``shop_monthly_kpis``.  A rerun
    replaces what they show; nothing is deleted.  Returns the monthly KPI table.
    """
    out = out or scratch_path(spark, "commerce_exports")
    counts = table_counts(read_tables(spark, folder, SHOP_TABLES))
    for row in counts.collect():
        log.info("loaded %s: %d rows", row["table_name"], row["rows"])
    master = read_order_master(spark, write_order_master(spark, folder, f"{out}/order_master"))
    publish_csv(om.order_export(master), f"{out}/order_export", f"{database}.shop_order_export", single_file=False)
    retention = om.retention_long(master).orderBy("cohort_month", "months_since_acquisition")
    publish_csv(retention, f"{out}/cohort_retention", f"{database}.shop_cohort_retention")
    kpis = om.monthly_kpis(master)
    publish_csv(kpis.orderBy("order_month"), f"{out}/monthly_kpis", f"{database}.shop_monthly_kpis")
    return kpis


_MASTER_SQL = f"""
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state, b.acquisition_channel,
         CAST(t.p AS DOUBLE) AS total_revenue, CAST(t.f AS DOUBLE) AS total_freight, t.n AS item_count,
         CAST(t.p + t.f AS DOUBLE) AS order_value,
         CAST(CASE WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 1 ELSE 0 END AS INTEGER)
           AS delivered_on_time
  FROM shop_orders o LEFT JOIN buyers b ON b.customer_id = o.customer_id
  LEFT JOIN (SELECT order_id, sum({money('price')}) AS p, sum({money('freight_value')}) AS f, count(*) AS n
             FROM order_items GROUP BY order_id) t ON t.order_id = o.order_id
  WHERE o.order_status = 'delivered'"""

ORDER_MASTER_SQL = _MASTER_SQL

ORDER_EXPORT_SQL = f"""
SELECT order_id, customer_unique_id, order_purchase_timestamp, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       order_value, item_count, delivered_on_time, customer_state
FROM ({_MASTER_SQL}) m
"""

_MONTHLY = f"""
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, count(*) AS orders,
         CAST(COALESCE(sum(CAST(order_value AS DECIMAL(20,2))), 0) AS DOUBLE) AS revenue,
         {div('sum(CAST(order_value AS DECIMAL(20,2)))', 'count(order_value)')} AS avg_order_value,
         count(DISTINCT customer_unique_id) AS unique_customers, avg(CAST(delivered_on_time AS DOUBLE)) AS on_time_rate
  FROM ({_MASTER_SQL}) m GROUP BY 1"""

MONTHLY_KPIS_SQL = _MONTHLY

MONTHLY_REVENUE_GROWTH_SQL = f"""
SELECT *, {rhu(pct('revenue - lag(revenue) OVER (ORDER BY order_month)', 'lag(revenue) OVER (ORDER BY order_month)'), 2)}
          AS revenue_growth_pct
FROM ({_MONTHLY}) k
"""

_PERSON_CELLS = f"""
  WITH d AS (SELECT customer_unique_id AS k, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
             FROM ({_MASTER_SQL}) x WHERE customer_unique_id IS NOT NULL),
  f AS (SELECT k, min(m) AS c FROM d GROUP BY k),
  cells AS (SELECT f.c AS cohort_month,
                   (year(d.m) - year(f.c)) * 12 + month(d.m) - month(f.c) AS off, count(DISTINCT d.k) AS active
            FROM d JOIN f USING (k) GROUP BY 1, 2),
  sz AS (SELECT c AS cohort_month, count(*) AS n FROM f GROUP BY 1)"""


def _wide_sql(value: str) -> str:
    cols = ", ".join(f"CAST(max(CASE WHEN off = {k} THEN {value} END) AS DOUBLE) AS m{k}" for k in range(24))
    return f"""{_PERSON_CELLS}
SELECT cohort_month, {cols}
FROM cells JOIN sz USING (cohort_month) GROUP BY cohort_month
"""


COHORT_COUNTS_SQL = _wide_sql("active")
RETENTION_MATRIX_SQL = _wide_sql(rhe(div("active", "n"), 4))

RETENTION_LONG_SQL = f"""{_PERSON_CELLS},
  g AS (SELECT c.cohort_month, o.off FROM (SELECT DISTINCT cohort_month FROM cells) c,
        range(0, (SELECT max(off) FROM cells) + 1) o(off))
SELECT strftime(g.cohort_month, '%Y-%m') AS cohort_month, CAST(g.off AS INTEGER) AS months_since_acquisition,
       {rhe(div('cells.active', 'sz.n'), 4)} AS retention_rate
FROM g LEFT JOIN cells ON cells.cohort_month = g.cohort_month AND cells.off = g.off
LEFT JOIN sz ON sz.cohort_month = g.cohort_month
"""

COMMERCE_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in SHOP_TABLES
)


def seller_delivery_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-time % and delivery days per seller with the change since the previous month present."""
    t = read_tables(spark, folder, ["order_items", "shop_orders"])
    return commerce.seller_delivery_trend(t["order_items"], t["shop_orders"])


SELLER_DELIVERY_TREND_SQL = f"""
WITH so AS (SELECT DISTINCT seller_id, order_id FROM order_items),
d AS (SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days,
             CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END AS on_time
      FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
m AS (SELECT so.seller_id, d.month, count(*) AS orders, sum(d.days) AS days_sum, sum(d.on_time) AS on_time_orders
      FROM so JOIN d ON d.order_id = so.order_id GROUP BY 1, 2),
p AS (SELECT seller_id, month, orders, {div('days_sum', 'orders')} AS avg_delivery_days,
             CAST(on_time_orders AS BIGINT) AS on_time_orders, {pct('on_time_orders', 'orders')} AS on_time_pct FROM m)
SELECT *, on_time_pct - lag(on_time_pct) OVER (PARTITION BY seller_id ORDER BY month) AS on_time_change_pts FROM p
"""


def delivery_by_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-time rate, delivery days and order value per customer state."""
    return om.delivery_by_state(_master(spark, folder))


def weekly_funnel_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sessions, carts, orders and conversion per channel, with the weekly change."""
    return commerce.weekly_funnel_trend(read_table(spark, folder, "web_sessions"))


def funnel_by_landing_week_report(spark: SparkSession, folder: str) -> DataFrame:
    """Later-week funnel of the users who first appeared in the same week."""
    return commerce.funnel_by_landing_week(read_table(spark, folder, "web_sessions"))


DELIVERY_BY_STATE_SQL = f"""
SELECT customer_state, strftime(order_purchase_timestamp, '%Y-%m') AS order_month, count(*) AS orders,
       count(order_delivered_customer_date) AS dated_orders, CAST(sum(delivered_on_time) AS BIGINT) AS on_time_orders,
       {pct('sum(delivered_on_time)', 'count(*)')} AS on_time_pct,
       {div("sum(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)))", 'count(order_delivered_customer_date)')} AS avg_delivery_days,
       {div('sum(CAST(order_value AS DECIMAL(20,2)))', 'count(order_value)')} AS avg_order_value
FROM ({_MASTER_SQL}) m GROUP BY 1, 2
"""

WEEKLY_FUNNEL_TREND_SQL = f"""
WITH s AS (SELECT acquisition_channel, CAST(date_trunc('week', session_date) AS DATE) AS week_start, session_id,
                  max(CASE WHEN added_to_cart = 1 THEN 1 ELSE 0 END) AS cart, max(CASE WHEN order_placed = 1 THEN 1 ELSE 0 END) AS ordered
           FROM web_sessions GROUP BY 1, 2, 3),
w AS (SELECT acquisition_channel, week_start, count(*) AS sessions, CAST(sum(cart) AS BIGINT) AS cart_adds,
             CAST(sum(ordered) AS BIGINT) AS orders FROM s GROUP BY 1, 2),
r AS (SELECT *, {pct('orders', 'sessions')} AS cvr_pct FROM w)
SELECT *, cvr_pct - lag(cvr_pct) OVER (PARTITION BY acquisition_channel ORDER BY week_start) AS cvr_change_pts FROM r
"""

FUNNEL_BY_LANDING_WEEK_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) *, CAST(date_trunc('week', session_date) AS DATE) AS week FROM web_sessions),
l AS (SELECT user_id, min(week) AS cohort_week FROM s GROUP BY user_id),
c AS (SELECT cohort_week, count(*) AS cohort_users FROM l GROUP BY cohort_week),
w AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS weeks_since_landing, count(DISTINCT user_id) AS active_users,
             count(*) AS sessions, count(*) FILTER (viewed_product = 1) AS product_views, count(*) FILTER (added_to_cart = 1) AS cart_adds,
             count(*) FILTER (checkout_started = 1) AS checkouts, count(*) FILTER (order_placed = 1) AS orders,
             count(DISTINCT user_id) FILTER (order_placed = 1) AS buyers
      FROM s JOIN l USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_since_landing, cohort_users, active_users, sessions, product_views, cart_adds, checkouts, orders, buyers,
       CAST(round(CAST(100 * orders AS DECIMAL(38, 10)) / sessions, 2) AS DOUBLE) AS overall_cvr_pct,
       CAST(round(CAST(100 * buyers AS DECIMAL(38, 10)) / cohort_users, 2) AS DOUBLE) AS cohort_conversion_pct
FROM w JOIN c USING (cohort_week)
"""


def experiment_readout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Decision table over all experiments: split check, conversion within 14 days, lift and significance."""
    return experiments.experiment_readout(read_table(spark, folder, "ab_assignments"), read_table(spark, folder, "shop_orders"))


EXPERIMENT_READOUT_SQL = f"""
WITH u AS (SELECT a.test_name, a.test_variant, a.user_id, bool_or(o.order_id IS NOT NULL) AS converted
           FROM ab_assignments a LEFT JOIN shop_orders o
             ON o.customer_id = a.user_id AND o.order_status = 'delivered'
            AND o.order_purchase_timestamp BETWEEN a.assigned_at AND a.assigned_at + INTERVAL 14 DAY
           WHERE a.test_variant IN ('A', 'B') GROUP BY ALL),
c AS (SELECT test_name, count(*) FILTER (test_variant = 'A') AS users_a, count(*) FILTER (test_variant = 'B') AS users_b,
             count(*) FILTER (test_variant = 'A' AND converted) AS converted_a,
             count(*) FILTER (test_variant = 'B' AND converted) AS converted_b FROM u GROUP BY test_name),
r AS (SELECT *, {div('converted_b', 'users_b')} - {div('converted_a', 'users_a')} AS lift,
             {div('converted_a + converted_b', 'users_a + users_b')} AS q FROM c),
z AS (SELECT *, lift / NULLIF(sqrt(q * (1 - q) * ({div('1', 'users_a')} + {div('1', 'users_b')})), 0) AS z_score FROM r)
SELECT test_name, users_a, users_b, converted_a, converted_b, 100 * lift AS absolute_lift_pct, z_score,
       CASE WHEN abs({pct('users_a', 'users_a + users_b')} - 50) > 5 THEN '{experiments.SRM_WARNING}'
            WHEN abs(z_score) >= 1.96 THEN '{experiments.SIGNIFICANT}' ELSE '{experiments.NOT_SIGNIFICANT}' END AS verdict
FROM z
"""


def shop_quality_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the key of every row that fails a check of the shop tables; return rows checked and failed per check."""
    tables = read_tables(spark, folder, ["shop_orders", "buyers", "order_items", "order_reviews"])
    written = write_table(shop_quality.failing_rows(*tables.values()), out or scratch_path(spark, "shop_quality"))
    failed = spark.read.parquet(written).groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
    checks = spark.createDataFrame(list(shop_quality.CHECKS.items()), "check_name string, table_name string")
    return (
        checks.join(table_counts(tables), "table_name").join(failed, "check_name", "left")
        .select("check_name", "table_name", F.col("rows").alias("rows_checked"), F.coalesce("rows_failed", F.lit(0)).alias("rows_failed"))
    )


SHOP_QUALITY_SQL = """
WITH o AS (SELECT *, order_purchase_timestamp AS d1, order_approved_at AS d2, order_delivered_carrier_date AS d3,
                  order_delivered_customer_date AS d4 FROM shop_orders),
f AS (
  SELECT 'no_buyer' AS check_name, 'shop_orders' AS table_name, count(*) AS rows_checked,
         count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM buyers)) AS rows_failed FROM o
  UNION ALL SELECT 'no_items', 'shop_orders', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_items)) FROM o
  UNION ALL SELECT 'no_delivery_date', 'shop_orders', count(*), count(*) FILTER (order_status = 'delivered' AND d4 IS NULL) FROM o
  UNION ALL SELECT 'dates_out_of_order', 'shop_orders', count(*),
                   count(*) FILTER (d2 < d1 OR d3 < d1 OR d4 < d1 OR d3 < d2 OR d4 < d2 OR d4 < d3) FROM o
  UNION ALL SELECT 'item_without_order', 'order_items', count(*),
                   count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_items
  UNION ALL SELECT 'review_without_order', 'order_reviews', count(*),
                   count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_reviews
  UNION ALL SELECT 'several_reviews', 'order_reviews', count(*), count(*) FILTER (n > 1)
            FROM (SELECT count(*) OVER (PARTITION BY order_id) AS n FROM order_reviews)
  UNION ALL SELECT 'shared_review_id', 'order_reviews', count(*), count(*) FILTER (lo <> hi)
            FROM (SELECT min(order_id) OVER w AS lo, max(order_id) OVER w AS hi FROM order_reviews WINDOW w AS (PARTITION BY review_id))
  UNION ALL SELECT 'untidy_city', 'buyers', count(*), count(*) FILTER (lower(trim(customer_city)) <> customer_city) FROM buyers)
SELECT * FROM f
"""


def experiment_daily_monitor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every experiment's result so far on each day, with a test that may be read daily."""
    return experiments.daily_monitor(read_table(spark, folder, "ab_assignments"), read_table(spark, folder, "shop_orders"))


EXPERIMENT_DAILY_MONITOR_SQL = """
WITH a AS (SELECT DISTINCT ON (test_name, user_id) test_name, user_id, test_variant, assigned_at FROM ab_assignments
           WHERE test_variant IN ('A', 'B') ORDER BY test_name, user_id, assigned_at, test_variant),
u AS (SELECT test_name, test_variant = 'B' AS b, CAST(assigned_at + INTERVAL 14 DAY AS DATE) AS look_date,
             EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = a.user_id AND o.order_status = 'delivered'
                     AND o.order_purchase_timestamp BETWEEN assigned_at AND assigned_at + INTERVAL 14 DAY) AS c FROM a),
d AS (SELECT test_name, look_date, count(*)::DOUBLE AS n, count(*) FILTER (WHERE b)::DOUBLE AS b, count(*) FILTER (WHERE c)::DOUBLE AS c,
             count(*) FILTER (WHERE b AND c)::DOUBLE AS k FROM u GROUP BY 1, 2),
s AS (SELECT *, sum(k - c * b / n) OVER w AS s, sum(CASE WHEN n > 1 THEN (n - b) * b * c * (n - c) / (n * n * (n - 1)) ELSE 0 END) OVER w AS v,
             CAST(sum(n - b) OVER w AS BIGINT) AS users_a, CAST(sum(b) OVER w AS BIGINT) AS users_b,
             CAST(sum(c - k) OVER w AS BIGINT) AS converted_a, CAST(sum(k) OVER w AS BIGINT) AS converted_b
      FROM d WINDOW w AS (PARTITION BY test_name ORDER BY look_date)),
e AS (SELECT *, s * s / (2 * (v + 10)) - ln(1 + v / 10) / 2 AS e FROM s)
SELECT test_name, look_date, users_a, users_b, converted_a, converted_b, round(e, 6) AS evidence,
       max(e) OVER (PARTITION BY test_name ORDER BY look_date) >= ln(20) AS significant
FROM e
"""


def channel_attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Web orders and their value, shared among all channels that brought the user in the 30 days before."""
    return attribution.channel_attribution(read_table(spark, folder, "web_sessions"))


CHANNEL_ATTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM web_sessions),
o AS (SELECT session_id AS o_id, user_id, session_date AS o_date, coalesce(cart_value, 0) AS value FROM s WHERE order_placed = 1),
t AS (SELECT o.*, s.acquisition_channel, s.session_id = o_id AS own, count(*) OVER (PARTITION BY o_id) AS touches
      FROM o JOIN s ON s.user_id = o.user_id AND s.session_date BETWEEN o_date - INTERVAL 30 DAY AND o_date)
SELECT acquisition_channel, count(*) FILTER (WHERE own) AS direct_orders, coalesce(sum(value) FILTER (WHERE own), 0) AS direct_value,
       count(DISTINCT o_id) AS touched_orders, sum(1.0::DOUBLE / touches) AS shared_orders, sum(value / touches) AS shared_value
FROM t GROUP BY 1
"""


def review_complaint_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of shop reviews with how much more often they stand in those with a low score."""
    return reviews.complaint_words(read_table(spark, folder, "order_reviews"))


REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH r AS (SELECT review_score <= 2 AS low, list_distinct(regexp_extract_all(nfc_normalize(lower(review_comment_message)), '[\p{L}\p{M}]+')) AS words
           FROM order_reviews WHERE review_comment_message IS NOT NULL),
w AS (SELECT low, unnest(words) AS word FROM r), n AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE low)::DOUBLE AS l FROM r)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews,
       (count(*) FILTER (WHERE low) / nullif(any_value(l), 0)) / (count(*) / any_value(n)) AS lift
FROM w, n GROUP BY word
"""
