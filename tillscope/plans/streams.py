"""Streaming reports over a folder's feeds; each run keeps its state in a fresh shared folder.

Feeds are read in micro-batches by size, because a feed may have many small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import lifetimes
from tillscope.session import scratch_path
from tillscope.sources import table_path
from tillscope.streaming import ingest, profiles


def transactions_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the transaction feed into a clean table holding each transaction once."""
    state = scratch_path(spark, "transactions_clean")
    return ingest.ingest_transactions(spark, table_path(folder, "transactions"), f"{state}/table", f"{state}/checkpoint", files_per_batch=None)


def daily_fraud_kpis_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fraud KPIs maintained from the transaction feed read as a stream."""
    state = scratch_path(spark, "daily_fraud_kpis")
    return ingest.run_daily_fraud_kpis(spark, table_path(folder, "transactions"), f"{state}/table", f"{state}/checkpoint", files_per_batch=None)


def conversion_funnel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-channel funnel maintained from the session log read as a stream."""
    state = scratch_path(spark, "conversion_funnel")
    return ingest.run_conversion_funnel(spark, table_path(folder, "web_sessions"), f"{state}/table", f"{state}/checkpoint", files_per_batch=None)


def chargeback_matching_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every chargeback with its transaction's account, matched from the two feeds as they arrive."""
    state = scratch_path(spark, "chargeback_matches")
    feeds = (table_path(folder, name) for name in ("transactions", "chargebacks"))
    return ingest.match_chargebacks(spark, *feeds, f"{state}/table", f"{state}/checkpoint", files_per_batch=None)


def account_fraud_shift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each account's fraud rate changed most, over all transactions that the feed has brought."""
    return lifetimes.fraud_rate_shifts(transactions_dedup_stream(spark, folder))


def transaction_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the transaction feed, renew the summaries of changed days, and profile 30 days up to each day."""
    state = scratch_path(spark, "transaction_profiles")
    stored = ingest.ingest_transactions(
        spark, table_path(folder, "transactions"), f"{state}/table", f"{state}/checkpoint", files_per_batch=None, with_day=True
    )
    return profiles.trailing_profiles(profiles.renew_daily_profiles(stored, "transaction_date", f"{state}/profiles"))


CHARGEBACK_MATCHING_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions)
SELECT c.chargeback_id, c.transaction_id, c.filed_at, c.chargeback_amount,
       CASE WHEN t.transaction_id IS NULL THEN 'unmatched' ELSE 'matched' END AS match_status,
       t.account_id, t.amount AS transaction_amount, t.is_fraud,
       CAST(floor((epoch_us(c.filed_at) - epoch_us(t.transaction_time)) / 86400000000.0) AS BIGINT) AS days_to_filing
FROM chargebacks c LEFT JOIN t ON c.transaction_id = t.transaction_id
"""

ACCOUNT_FRAUD_SHIFT_SQL = """
WITH d AS (SELECT account_id, CAST(transaction_time AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f
           FROM (SELECT DISTINCT ON (transaction_id) * FROM transactions) GROUP BY 1, 2),
c AS (SELECT b.account_id, b.day, sum(a.n)::DOUBLE AS n1, sum(a.f)::DOUBLE AS f1 FROM d b JOIN d a ON a.account_id = b.account_id AND a.day < b.day GROUP BY 1, 2),
t AS (SELECT account_id, sum(n)::DOUBLE AS n, sum(f)::DOUBLE AS f FROM d GROUP BY 1),
p AS (SELECT c.account_id, c.day, n1, f1, n - n1 AS n2, f - f1 AS f2, n, f FROM c JOIN t USING (account_id) WHERE f > 0 AND f < n),
l AS (SELECT *, 2 * (CASE WHEN f1 > 0 THEN f1 * ln(f1 / n1) ELSE 0 END + CASE WHEN n1 > f1 THEN (n1 - f1) * ln((n1 - f1) / n1) ELSE 0 END
                   + CASE WHEN f2 > 0 THEN f2 * ln(f2 / n2) ELSE 0 END + CASE WHEN n2 > f2 THEN (n2 - f2) * ln((n2 - f2) / n2) ELSE 0 END
                   - f * ln(f / n) - (n - f) * ln((n - f) / n)) AS e FROM p),
m AS (SELECT *, max(e) OVER (PARTITION BY account_id) AS most FROM l)
SELECT DISTINCT ON (account_id) account_id, day AS change_date, 100 * f1 / n1 AS rate_before_pct, 100 * f2 / n2 AS rate_after_pct, round(e, 6) AS evidence
FROM m WHERE e > most - 1e-9 ORDER BY account_id, day
"""

TRANSACTIONS_DEDUP_STREAM_SQL = """
SELECT DISTINCT ON (transaction_id) transaction_id, account_id, transaction_time, amount, is_fraud, is_recovered,
       flagged_time, resolved_time
FROM transactions
"""

DAILY_FRAUD_KPIS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT ON (transaction_id) * FROM transactions),
a AS (SELECT CAST(transaction_time AS DATE) AS report_date, count(*) AS total_transactions,
             count(CASE WHEN is_fraud = 1 THEN 1 END) AS fraud_cases,
             count(CASE WHEN is_fraud = 1 AND is_recovered = 1 THEN 1 END) AS recovered_cases
      FROM d GROUP BY 1)
SELECT report_date, total_transactions, fraud_cases,
       100.0::DOUBLE * fraud_cases / NULLIF(total_transactions, 0)::DOUBLE AS fraud_rate_pct, recovered_cases,
       100.0::DOUBLE * recovered_cases / NULLIF(fraud_cases, 0)::DOUBLE AS recovery_rate_pct
FROM a
"""

CONVERSION_FUNNEL_STREAM_SQL = """
WITH s AS (SELECT acquisition_channel, session_id,
                  max(CASE WHEN viewed_product = 1 THEN 1 ELSE 0 END) AS v, max(CASE WHEN added_to_cart = 1 THEN 1 ELSE 0 END) AS c,
                  max(CASE WHEN checkout_started = 1 THEN 1 ELSE 0 END) AS k, max(CASE WHEN order_placed = 1 THEN 1 ELSE 0 END) AS o
           FROM web_sessions GROUP BY acquisition_channel, session_id),
f AS (SELECT acquisition_channel, count(*) AS sessions, sum(v)::BIGINT AS product_views, sum(c)::BIGINT AS cart_adds,
             sum(k)::BIGINT AS checkouts, sum(o)::BIGINT AS orders FROM s GROUP BY acquisition_channel)
SELECT acquisition_channel, sessions, product_views,
       CAST(ROUND(CAST(100.0::DOUBLE * product_views / NULLIF(sessions, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS view_rate_pct,
       cart_adds, CAST(ROUND(CAST(100.0::DOUBLE * cart_adds / NULLIF(product_views, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS cart_rate_pct,
       checkouts, CAST(ROUND(CAST(100.0::DOUBLE * checkouts / NULLIF(cart_adds, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS checkout_rate_pct,
       orders, CAST(ROUND(CAST(100.0::DOUBLE * orders / NULLIF(sessions, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS overall_cvr_pct,
       cart_adds - orders AS cart_abandonment_count
FROM f
"""
