"""How long customers keep buying, and from which day an account's fraud rate is different."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions import month_start, pct, whole_days
from tillscope.operators.ranking import attach_row


def lifetime_curve(clean: DataFrame, quiet_days: int = 90) -> DataFrame:
    """The share of each monthly cohort that still buys after each lifetime (Kaplan-Meier estimate).

    A customer's lifetime runs from its first to its last purchase in whole days.  It has stopped if the
    newest purchase of all came more than ``quiet_days`` after its own last one; anyone else may buy again,
    and only counts as having reached its lifetime.  One row per cohort and lifetime at which someone stopped.
    """
    latest = clean.agg(F.max("invoice_date").alias("latest"))
    customers = clean.groupBy("customer_id").agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))
    stopped = F.col("latest") > F.col("last") + F.make_dt_interval(F.lit(quiet_days))
    ended = (
        attach_row(customers, latest)
        .groupBy(month_start("first").alias("cohort_month"), whole_days("first", "last").alias("lifetime_days"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(stopped).alias("stopped"))
    )
    longest_first = Window.partitionBy("cohort_month").orderBy(F.desc("lifetime_days"))
    shortest_first = Window.partitionBy("cohort_month").orderBy("lifetime_days")
    staying = F.product(1 - F.col("stopped") / F.col("at_risk")).over(shortest_first)
    return (
        ended.withColumn("at_risk", F.sum("customers").over(longest_first)).where("stopped > 0")
        .select("cohort_month", "lifetime_days", "at_risk", "stopped", (100 * staying).alias("still_buying_pct"))
    )


def _log_likelihood(frauds: Column, count: Column) -> Column:
    part = lambda x: F.when(x > 0, x * F.log(x / count)).otherwise(0.0)
    return part(frauds) + part(count - frauds)


def fraud_rate_shifts(transactions: DataFrame) -> DataFrame:
    """The day on which each account's fraud rate changed most clearly.

    ``transactions`` holds each transaction once.  Every day but an account's first is tried as the start of
    a new rate; ``evidence`` is twice the gain in log-likelihood over a single rate, and the earliest of
    equally good days wins.  Accounts with one day, without fraud or with nothing else have no change.
    Transactions are counted per account and day before anything is compared.
    """
    days = transactions.groupBy("account_id", F.to_date("transaction_time").alias("change_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud") == 1).alias("f")
    )
    account = Window.partitionBy("account_id")
    before = account.orderBy("change_date").rowsBetween(Window.unboundedPreceding, -1)
    counted = days.select(
        "account_id", "change_date", F.sum("n").over(before).alias("n1"), F.sum("f").over(before).alias("f1"),
        F.sum("n").over(account).alias("n_all"), F.sum("f").over(account).alias("f_all"),
    ).where("n1 is not null and f_all > 0 and f_all < n_all")
    n1, f1, n2, f2 = F.col("n1"), F.col("f1"), F.col("n_all") - F.col("n1"), F.col("f_all") - F.col("f1")
    gain = 2 * (_log_likelihood(f1, n1) + _log_likelihood(f2, n2) - _log_likelihood(F.col("f_all"), F.col("n_all")))
    found = counted.select(
        "account_id", "change_date", pct(f1, n1).alias("rate_before_pct"), pct(f2, n2).alias("rate_after_pct"), gain.alias("gain")
    ).withColumn("most", F.max("gain").over(account))
    best = F.min(F.struct("change_date", "rate_before_pct", "rate_after_pct", F.round("gain", 6).alias("evidence")))
    return found.where("gain > most - 1e-9").groupBy("account_id").agg(best.alias("best")).select("account_id", "best.*")


def purchases(clean: DataFrame) -> DataFrame:
    """One row per invoice of a customer, at the time of its latest clean line."""
    return clean.groupBy("customer_id", "invoice").agg(F.max("invoice_date").alias("bought_at"))


def _histories(bought: DataFrame, cutoff: Column, horizon: int, memory: int) -> DataFrame:
    """Customers known at ``cutoff``, in groups of alike recent purchases, with what they bought after it."""
    days = lambda n: F.make_dt_interval(F.lit(n))
    before, at = F.col("bought_at") <= cutoff, F.col("bought_at")
    customers = bought.groupBy("customer_id").agg(
        F.count_if(before).alias("purchases_before"), F.count_if(before & (at > cutoff - days(memory))).alias("recent"),
        F.max(F.when(before, at)).alias("last"), F.count_if(~before & (at <= cutoff + days(horizon))).alias("later"),
    ).where("purchases_before > 0")
    return customers.select(
        "customer_id", "purchases_before", "later", F.floor(2 * F.log2(F.col("recent") + 1)).alias("level"),
        F.floor(F.log2(F.timestamp_diff("DAY", F.col("last"), cutoff) / 15 + 1)).alias("quiet"),
    )


def purchase_forecast(bought: DataFrame, cutoff: Column, horizon: int = 90, memory: int = 180, prior: float = 10.0) -> DataFrame:
    """How many purchases each customer will make in the ``horizon`` days after ``cutoff``.

    ``bought`` is the table of :func:`purchases`.  What customers did in the ``horizon`` days before the cutoff shows
    what to expect: the mean over those who had then bought as often in ``memory`` days, and as long ago, as this one has now.  Small groups
    lean towards the mean of all who had bought as often, as if that mean had been seen ``prior`` times.
    Purchases after the cutoff are only counted as ``later``, never learned from.
    """
    back = cutoff - F.make_dt_interval(F.lit(horizon))
    past = _histories(bought.where(F.col("bought_at") <= cutoff), back, horizon, memory)
    total, count = F.sum("later").cast("double"), F.count(F.lit(1))
    by_level = past.groupBy("level").agg((total / count).alias("level_mean"))
    by_group = past.groupBy("level", "quiet").agg(total.alias("seen"), count.alias("n"))
    now = _histories(bought, cutoff, horizon, memory)
    blended = (F.coalesce("seen", F.lit(0.0)) + prior * F.col("level_mean")) / (F.coalesce("n", F.lit(0)) + prior)
    # Before the first full horizon, or for a level never seen, purchases go on at their pace in memory.
    pace = (F.pow(2.0, F.col("level") / 2) - 1) * horizon / memory
    return now.join(by_level, "level", "left").join(by_group, ["level", "quiet"], "left").select(
        "customer_id", "purchases_before", F.coalesce(blended, pace).alias("expected_purchases"), "later"
    )
