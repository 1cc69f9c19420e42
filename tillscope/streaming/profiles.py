"""Daily summaries of the transaction feed that answer any date range without reading transactions again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct accounts are off by 0.8 % (one standard error), ranks of amounts by less than 0.4 % of their number.
ACCOUNT_BITS, AMOUNT_ITEMS = 14, 1000

PROFILE = "day date, transactions long, amounts_known long, accounts binary, amounts binary"


def renew_daily_profiles(transactions: DataFrame, day: str, profiles: str) -> DataFrame:
    """Summarise the days whose transactions changed since the last run; return one summary per day.

    ``transactions`` holds each transaction once and only grows; ``day`` is its date column, best the one that it is
    partitioned by, because then only changed days are read.  Summaries are added under ``profiles``; of
    several for one day the one with the most transactions counts.
    """
    spark = transactions.sparkSession
    spark.createDataFrame([], PROFILE).write.mode("append").parquet(profiles)
    saved = current_profiles(spark, profiles)
    counts = transactions.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("now"))
    changed = counts.join(saved.select("day", "transactions"), "day", "left").where("transactions is null or transactions < now")
    days = [r["day"] for r in changed.select("day").collect()]  # at most one value per calendar day
    summaries = transactions.where(F.col(day).isin(days)).groupBy(F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count("amount").alias("amounts_known"),
        F.hll_sketch_agg("account_id", ACCOUNT_BITS).alias("accounts"), F.kll_sketch_agg_double("amount", AMOUNT_ITEMS).alias("amounts"),
    )
    if days:
        summaries.write.mode("append").parquet(profiles)
    return current_profiles(spark, profiles)


def current_profiles(spark: SparkSession, profiles: str) -> DataFrame:
    """The newest summary of each day."""
    stored = spark.read.schema(PROFILE).parquet(profiles)
    newest = F.max_by(F.struct(*stored.columns[1:]), "transactions").alias("newest")
    return stored.groupBy("day").agg(newest).select("day", "newest.*")


def trailing_profiles(profiles: DataFrame, days: int = 30) -> DataFrame:
    """For each day with transactions: volume, active accounts and amount quantiles of the ``days`` up to it.

    Only the saved summaries are read and merged.  Quantiles are NULL where no amount is known.
    """
    ends = profiles.select(F.col("day").alias("profile_date"))
    reaching = profiles.withColumn("profile_date", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = reaching.join(ends, "profile_date").groupBy("profile_date").agg(
        F.sum("transactions").alias("transactions"), F.sum("amounts_known").alias("known"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        F.kll_merge_agg_double(F.when(F.col("amounts_known") > 0, F.col("amounts"))).alias("amounts"),
    )
    quantile = lambda q: F.when(F.col("known") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
    return merged.select(
        "profile_date", "transactions", "active_accounts",
        *(quantile(q).alias(f"amount_p{round(100 * q)}") for q in (0.5, 0.95, 0.99)),
    )
