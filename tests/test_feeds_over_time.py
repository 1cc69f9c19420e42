"""What changes when feeds arrive in pieces, late or after a stop: matches, daily tables, summaries and forecasts."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from tests.test_streaming import _split_feed
from tillscope.operators import lifetimes
from tillscope.plans import segmentation, streams
from tillscope.sources.schemas import TRANSACTIONS
from tillscope.streaming import ingest, profiles


def _folders(*names):
    base = tempfile.mkdtemp(prefix="tillscope-feeds-")
    return [os.path.join(base, n) for n in names]


def _deliver(feed, staged, names):
    os.makedirs(staged, exist_ok=True)
    for name in names:
        os.link(os.path.join(feed, name), os.path.join(staged, name))


def test_late_rows_stay_in_the_daily_kpis_after_a_restart(spark, odd):
    feed = _split_feed(os.path.join(odd, "transactions.parquet"), 4)
    staged, table, progress = _folders("staged", "table", "progress")
    for names in (["part-003.parquet", "part-001.parquet"], ["part-000.parquet", "part-002.parquet"]):
        _deliver(feed, staged, names)
        daily = ingest.run_daily_fraud_kpis(spark, staged, table, progress)
    assert_same_rows(daily, duckdb_result(odd, streams.DAILY_FRAUD_KPIS_STREAM_SQL))


def test_chargebacks_match_whichever_feed_comes_first(spark, odd):
    feeds = {name: _split_feed(os.path.join(odd, f"{name}.parquet"), 3) for name in ("transactions", "chargebacks")}
    payments, disputes, table, progress = _folders("payments", "disputes", "table", "progress")
    _deliver(feeds["chargebacks"], disputes, ["part-000.parquet", "part-001.parquet"])
    _deliver(feeds["transactions"], payments, ["part-002.parquet"])
    early = ingest.match_chargebacks(spark, payments, disputes, table, progress)
    assert early.where("match_status = 'unmatched'").count() > early.where("match_status = 'matched'").count() > 0
    patient = ingest.match_chargebacks(spark, payments, disputes, table, progress, waiting=dt.timedelta(hours=1))
    assert patient.where("match_status = 'unmatched'").count() == 0 and patient.count() == early.where("match_status = 'matched'").count()
    _deliver(feeds["transactions"], payments, ["part-001.parquet", "part-000.parquet"])
    _deliver(feeds["chargebacks"], disputes, ["part-002.parquet"])
    for _ in range(2):
        assert_same_rows(ingest.match_chargebacks(spark, payments, disputes, table, progress), duckdb_result(odd, streams.CHARGEBACK_MATCHING_SQL))


def test_planted_change_of_an_account_is_dated(spark):
    """Made-up account: no fraud for twenty days, then every second transaction."""
    start = dt.datetime(2026, 1, 1)
    rows = [(d * 10 + i, 7, start + dt.timedelta(days=d, hours=i), 5.0, int(d >= 20 and i % 2), 0, None, None) for d in range(30) for i in range(10)]
    rows += [(1000 + d, 8, start + dt.timedelta(days=d), 5.0, 0, 0, None, None) for d in range(5)]
    found = lifetimes.fraud_rate_shifts(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    assert [(r.account_id, r.change_date, r.rate_before_pct, r.rate_after_pct) for r in found] == [(7, dt.date(2026, 1, 21), 0.0, 50.0)]


def test_trailing_profiles_keep_their_stated_error(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "transactions.parquet")).dropDuplicates(["transaction_id"]).select(
        F.to_date("transaction_time").alias("day"), "account_id", "amount").toPandas()
    got = streams.transaction_profiles_job(spark, sf001).collect()
    assert {r.profile_date for r in got} == set(feed["day"])
    for row in got[::10]:
        window = feed[(feed["day"] <= row.profile_date) & (feed["day"] > row.profile_date - dt.timedelta(days=30))]
        amounts, accounts = np.sort(window["amount"].dropna()), window["account_id"].nunique()
        assert row.transactions == len(window) and abs(row.active_accounts - accounts) <= max(1, 0.03 * accounts)
        for q, value in ((0.5, row.amount_p50), (0.95, row.amount_p95), (0.99, row.amount_p99)):
            first, last = np.searchsorted(amounts, value), np.searchsorted(amounts, value, "right") - 1
            target, slack = q * (len(amounts) - 1), max(1, 0.01 * len(amounts))
            assert amounts[first] == value and first - slack <= target <= last + slack


def test_only_changed_days_get_a_new_summary(spark):
    (folder,) = _folders("profiles")
    schema = "day date, account_id long, amount double"
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    rows = [(d, i, None if d == days[2] else float(i)) for d in days for i in range(5)]
    profiles.renew_daily_profiles(spark.createDataFrame(rows, schema), "day", folder)
    renewed = profiles.renew_daily_profiles(spark.createDataFrame([*rows, (days[0], 9, 100.0)], schema), "day", folder)
    assert spark.read.parquet(folder).groupBy("day").count().where("count = 2").select("day").collect() == [(days[0],)]
    got = {r.profile_date: r for r in profiles.trailing_profiles(renewed, days=1).collect()}
    assert got[days[0]].transactions == 6 and got[days[0]].amount_p99 == 100.0 and got[days[2]].amount_p50 is None


def test_purchase_forecast_beats_the_mean_and_ignores_the_future(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    proof = segmentation.customer_purchase_forecast_job(spark, folder).toPandas()
    actual, expected = proof["actual_purchases"], proof["expected_purchases"]
    assert len(proof) >= 100 and (expected >= 0).all() and (proof["purchases_before"] > 0).all()
    assert (actual - expected).abs().mean() < (actual - actual.mean()).abs().mean()
    bought = lifetimes.purchases(segmentation.invoice_lines_clean(spark, folder))
    cutoff = F.lit("2025-09-01 00:00:00").cast("timestamp_ntz")
    known = [{(r[0], r[2]) for r in lifetimes.purchase_forecast(b, cutoff).collect()} for b in (bought, bought.where(F.col("bought_at") <= cutoff))]
    assert known[0] == known[1]


def test_empty_feeds(spark):
    assert lifetimes.fraud_rate_shifts(spark.createDataFrame([], TRANSACTIONS)).count() == 0
