"""Structured Streaming jobs over append-only Parquet feeds.

Each job reads its feed with a declared schema, counts redelivered copies once, and keeps its progress
in a checkpoint folder: restarting with the same folders resumes from the saved offsets and neither
loses nor repeats rows.  Copies are found among the stored rows of the same day, so a row counts however
late it arrives.  ``trigger(availableNow=True)`` drains what is available and stops, which makes the same
code usable as a scheduled incremental job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.functions import pct
from tillscope.operators.commerce import FUNNEL_FLAGS, funnel_rates
from tillscope.sources.schemas import CHARGEBACKS, TRANSACTIONS, WEB_SESSIONS
from tillscope.sources.sinks import write_table

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
#: Size of a micro-batch that is not limited by its number of files.
BATCH_BYTES = 1_000_000_000


def _is_file(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def read_feed(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A streaming read of a Parquet feed in file order, ``files_per_batch`` files per micro-batch.

    With None a micro-batch takes files up to ``BATCH_BYTES``, so that many small files need few of them.
    ``source`` is a folder that files are appended to, or a single file (then its folder is watched
    for that file name only).
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _exists(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _not_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` isn't stored; stored keys are shuffled, because one machine may not hold them all."""
    return rows.join(stored.hint("merge"), key, "left_anti")


def _store_once(stream: DataFrame, table: str, checkpoint: str, key: str, day: str) -> DataFrame:
    """Append each ``key`` of a feed exactly once to a Parquet table partitioned by ``day``; return the table.

    Copies of a row share its day, so a batch is compared with the stored keys of its own days only,
    however late they arrive.  A batch that is replayed after a stop finds its stored rows and adds the rest.
    """
    schema = stream.schema

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates([key])
        if _exists(batch.sparkSession, table):
            days = [r[0] for r in batch.select(day).distinct().collect()]
            stored = batch.sparkSession.read.schema(schema).parquet(table).where(F.col(day).isin(days)).select(key)
            batch = _not_stored(batch, stored, key).select(schema.names)
        batch.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(table)

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()
    _drain(query)
    return stream.sparkSession.read.schema(schema).parquet(table)


def ingest_transactions(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = 1, with_day: bool = False
) -> DataFrame:
    """Store each transaction exactly once in a Parquet table partitioned by transaction date.

    A transaction is kept however late it arrives.  A restart with the same ``checkpoint`` goes on where
    the last run stopped.  Returns the table as read back, ``with_day`` with the date that it is partitioned by.
    """
    stream = read_feed(spark, source, TRANSACTIONS, files_per_batch).withColumn("transaction_date", F.to_date("transaction_time"))
    stored = _store_once(stream, table, checkpoint, "transaction_id", "transaction_date")
    return stored if with_day else stored.select(*TRANSACTION_COLUMNS)


def run_daily_fraud_kpis(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep each transaction of the feed once and write the daily KPIs over all of them; return these.

    Rows land in their day however late they arrive.  ``table`` gets the transactions and, next to them, a
    version of the daily table per run.
    """
    stored = ingest_transactions(spark, source, f"{table}/transactions", checkpoint, files_per_batch)
    fraud = F.col("is_fraud") == 1
    counts = stored.groupBy(F.to_date("transaction_time").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(fraud).alias("fraud_cases"),
        F.count_if(fraud & (F.col("is_recovered") == 1)).alias("recovered_cases"),
    )
    daily = counts.select(
        "report_date", "total_transactions", "fraud_cases",
        pct("fraud_cases", "total_transactions").alias("fraud_rate_pct"),
        "recovered_cases",
        pct("recovered_cases", "fraud_cases").alias("recovery_rate_pct"),
    )
    return spark.read.schema(daily.schema).parquet(write_table(daily, f"{table}/daily"))


def match_chargebacks(
    spark: SparkSession, transactions: str, chargebacks: str, table: str, checkpoint: str, waiting: dt.timedelta = dt.timedelta(0),
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Match chargebacks with their transactions as both feeds arrive; return all that can be given out now.

    Each feed is read as a stream and its rows are stored once, chargebacks with their time of arrival.  Stored
    chargebacks without a match are then looked up among all stored transactions, whichever came first, and
    their matches are stored too.  A chargeback without a match is given out as 'unmatched' once it has waited
    for ``waiting``; if its transaction comes later, the next run gives it out as 'matched'.
    """
    disputes = read_feed(spark, chargebacks, CHARGEBACKS, files_per_batch).withColumns(
        {"filed_date": F.to_date("filed_at"), "arrived_at": F.current_timestamp()}
    )
    stored = _store_once(disputes, f"{table}/chargebacks", f"{checkpoint}/chargebacks", "chargeback_id", "filed_date")
    payments = read_feed(spark, transactions, TRANSACTIONS, files_per_batch).select(
        "transaction_id", "account_id", F.col("amount").alias("transaction_amount"), "is_fraud", "transaction_time",
        F.to_date("transaction_time").alias("transaction_date"),
    )
    payments = _store_once(payments, f"{table}/transactions", f"{checkpoint}/transactions", "transaction_id", "transaction_date")
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("transaction_time"), F.col("filed_at")) / F.lit(86_400_000_000))
    known = f"{table}/matches"
    waits = _not_stored(stored, spark.read.schema("chargeback_id long").parquet(known), "chargeback_id") if _exists(spark, known) else stored
    waits.join(payments, "transaction_id").select(
        "chargeback_id", "filed_date", "account_id", "transaction_amount", "is_fraud", days.alias("days_to_filing")
    ).hint("rebalance", "filed_date").write.mode("append").partitionBy("filed_date").parquet(known)
    matches = spark.read.schema(
        "chargeback_id long, account_id long, transaction_amount double, is_fraud int, days_to_filing long, filed_date date"
    ).parquet(known)
    found = matches.drop("filed_date").withColumn("match_status", F.lit("matched"))
    waited = F.col("arrived_at") <= F.current_timestamp() - F.make_dt_interval(secs=F.lit(waiting.total_seconds()))
    return stored.join(found, "chargeback_id", "left").where(F.col("match_status").isNotNull() | waited).select(
        "chargeback_id", "transaction_id", "filed_at", "chargeback_amount", F.coalesce("match_status", F.lit("unmatched")).alias("match_status"),
        "account_id", "transaction_amount", "is_fraud", "days_to_filing",
    )


def run_conversion_funnel(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep each session of the session log once, however late it arrives; return the current funnel with rates."""
    stream = read_feed(spark, source, WEB_SESSIONS, files_per_batch).withColumn("day", F.col("session_date"))
    counts = _store_once(stream, table, checkpoint, "session_id", "day").groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(F.when(F.col(flag) == 1, 1)).alias(name) for flag, name in FUNNEL_FLAGS],
    )
    return funnel_rates(counts)
