"""Streaming jobs: redeliveries across micro-batches count once, and a restart resumes exactly once."""

import datetime as dt
import os
import tempfile

import duckdb

from tillscope.streaming import ingest


def _split_feed(source: str, parts: int) -> str:
    """Copy a Parquet table into ``parts`` files (in row order) in a fresh folder, as a feed would arrive."""
    out = tempfile.mkdtemp(prefix="tillscope-feed-")
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{source}')").fetchone()[0]
    step = -(-n // parts)
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{source}') LIMIT {step} OFFSET {i * step}) TO '{out}/part-{i:03d}.parquet'"
        )
    return out


def test_dedup_ingest_restarts_exactly_once(spark, sf001):
    source = os.path.join(sf001, "transactions.parquet")
    feed = _split_feed(source, 4)
    staged = tempfile.mkdtemp(prefix="tillscope-stage-")
    state = tempfile.mkdtemp(prefix="tillscope-state-")
    names = sorted(os.listdir(feed))
    for name in names[:2]:
        os.link(os.path.join(feed, name), os.path.join(staged, name))
    first = ingest.ingest_transactions(spark, staged, f"{state}/table", f"{state}/ckpt").count()
    for name in names[2:]:
        os.link(os.path.join(feed, name), os.path.join(staged, name))
    table = ingest.ingest_transactions(spark, staged, f"{state}/table", f"{state}/ckpt")
    again = ingest.ingest_transactions(spark, staged, f"{state}/table", f"{state}/ckpt")
    distinct = duckdb.connect().execute(f"SELECT count(DISTINCT transaction_id) FROM read_parquet('{source}')").fetchone()[0]
    assert 0 < first < distinct
    assert table.count() == distinct and table.select("transaction_id").distinct().count() == distinct
    assert again.count() == distinct


def test_daily_kpis_stream_equals_batch_over_distinct_rows(spark, sf001):
    source = os.path.join(sf001, "transactions.parquet")
    feed = _split_feed(source, 3)
    state = tempfile.mkdtemp(prefix="tillscope-state-")
    got = {r["report_date"]: (r["total_transactions"], r["fraud_cases"], r["recovered_cases"])
           for r in ingest.run_daily_fraud_kpis(spark, feed, f"{state}/t", f"{state}/c").collect()}
    expected = duckdb.connect().execute(f"""
        SELECT CAST(transaction_time AS DATE), count(*), count(CASE WHEN is_fraud = 1 THEN 1 END),
               count(CASE WHEN is_fraud = 1 AND is_recovered = 1 THEN 1 END)
        FROM (SELECT DISTINCT ON (transaction_id) * FROM read_parquet('{source}')) GROUP BY 1""").fetchall()
    assert got == {d if isinstance(d, dt.date) else d.date(): (a, b, c) for d, a, b, c in expected}


def test_funnel_stream_counts_sessions_once_across_batches(spark, sf001):
    source = os.path.join(sf001, "web_sessions.parquet")
    feed = _split_feed(source, 3)
    state = tempfile.mkdtemp(prefix="tillscope-state-")
    got = {r["acquisition_channel"]: r["sessions"] for r in ingest.run_conversion_funnel(spark, feed, f"{state}/t", f"{state}/c").collect()}
    expected = dict(duckdb.connect().execute(
        f"SELECT acquisition_channel, count(DISTINCT session_id) FROM read_parquet('{source}') GROUP BY 1").fetchall())
    assert got == expected


def test_late_rows_are_kept_across_files_and_restarts(spark, odd):
    for name, key, run in (
        ("transactions", "transaction_id", lambda *a: ingest.ingest_transactions(*a).count()),
        ("web_sessions", "session_id", lambda *a: ingest.run_conversion_funnel(*a).agg({"sessions": "sum"}).first()[0]),
    ):
        source = os.path.join(odd, f"{name}.parquet")
        feed, staged, state = _split_feed(source, 4), tempfile.mkdtemp(prefix="tillscope-stage-"), tempfile.mkdtemp(prefix="tillscope-state-")
        for i, part in enumerate(sorted(os.listdir(feed))):
            os.link(os.path.join(feed, part), os.path.join(staged, part))
            if i in (1, 3):
                stored = run(spark, staged, f"{state}/table", f"{state}/checkpoint")
        # The last batches are replayed under a new checkpoint and must change nothing.
        replayed = run(spark, staged, f"{state}/table", f"{state}/other")
        distinct = duckdb.connect().execute(f"SELECT count(DISTINCT {key}) FROM read_parquet('{source}')").fetchone()[0]
        assert stored == replayed == distinct


def test_many_small_files_need_few_batches_and_stored_keys_are_shuffled(spark, sf001):
    feed, state = _split_feed(os.path.join(sf001, "transactions.parquet"), 6), tempfile.mkdtemp(prefix="tillscope-state-")
    for files, progress, batches in ((None, "by-size", 1), (2, "by-number", 3)):
        ingest.ingest_transactions(spark, feed, f"{state}/{progress}", f"{state}/progress/{progress}", files_per_batch=files)
        assert len([x for x in os.listdir(f"{state}/progress/{progress}/commits") if x.isdigit()]) == batches
    rows = spark.read.parquet(feed)
    assert "SortMergeJoin" in ingest._not_stored(rows, rows.limit(3), "transaction_id")._jdf.queryExecution().executedPlan().toString()
