"""Online-shop reporting: conversion funnel, cart abandonment, cohorts, repeat purchase, revenue, sellers.

Scale notes.  Distinct counts are reduced to their grain first (session, order, customer) so no
aggregate carries several ``count(DISTINCT ...)`` (which Spark plans as an ``Expand`` that multiplies
rows).  Child tables are aggregated to their parent grain before a join, so joins never multiply
item or review rows.  Money is summed as ``decimal(18,2)``: exact, and independent of partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions import (
    as_timestamp, money, month_start, months_crossed, ntz_literal, pct, ratio, round_half_up, shift_months,
    week_start,
)

DELIVERED = "delivered"
FUNNEL_FLAGS = [
    ("viewed_product", "product_views"),
    ("added_to_cart", "cart_adds"),
    ("checkout_started", "checkouts"),
    ("order_placed", "orders"),
]


def _since_months(as_of: str | dt.datetime, months: int) -> dt.datetime:
    return shift_months(as_timestamp(as_of), -months)


def sessions_since(sessions: DataFrame, as_of: str | dt.datetime = "2026-07-01", months: int = 3) -> DataFrame:
    """Session rows dated on or after ``as_of`` minus ``months`` calendar months (no upper bound)."""
    cutoff = _since_months(as_of, months).date()
    return sessions.filter(F.col("session_date") >= F.lit(cutoff))


def funnel_rates(counts: DataFrame) -> DataFrame:
    """Stage rates and cart abandonment from per-channel funnel counts."""
    return counts.select(
        "acquisition_channel",
        "sessions",
        "product_views",
        round_half_up(pct("product_views", "sessions"), 2).alias("view_rate_pct"),
        "cart_adds",
        round_half_up(pct("cart_adds", "product_views"), 2).alias("cart_rate_pct"),
        "checkouts",
        round_half_up(pct("checkouts", "cart_adds"), 2).alias("checkout_rate_pct"),
        "orders",
        round_half_up(pct("orders", "sessions"), 2).alias("overall_cvr_pct"),
        (F.col("cart_adds") - F.col("orders")).alias("cart_abandonment_count"),
    )


def funnel_counts(sessions: DataFrame) -> DataFrame:
    """Per channel: distinct sessions, and distinct sessions with each stage flag set.

    Rows are first reduced to one per (channel, session) with the maximum of every flag, so each
    later count is a plain sum: one shuffle on the session key, partially aggregated map-side.
    """
    per_session = sessions.groupBy("acquisition_channel", "session_id").agg(
        *[F.max(F.when(F.col(flag) == 1, 1).otherwise(0)).alias(flag) for flag, _ in FUNNEL_FLAGS]
    )
    return per_session.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(flag).cast("long").alias(name) for flag, name in FUNNEL_FLAGS],
    )


def conversion_funnel(sessions: DataFrame, as_of: str | dt.datetime = "2026-07-01", months: int = 3) -> DataFrame:
    """Per-channel funnel over the trailing ``months``: sessions, stage counts, stage rates, abandonment.

    Stages are independent flags, not a sequence.  The channel text is grouped exactly (case and
    trailing blanks matter; NULL is its own group).  Repeated session rows do not change results.
    """
    return funnel_rates(funnel_counts(sessions_since(sessions, as_of, months)))


def conversion_funnel_approx(
    sessions: DataFrame, as_of: str | dt.datetime = "2026-07-01", months: int = 3, lg_config_k: int = 16
) -> DataFrame:
    """The funnel with HyperLogLog distinct session counts (DataSketches, 2^lg_config_k buckets).

    lg_config_k = 16 gives a relative standard error of about 0.4%, so a 2% error bound is about
    five standard errors.  No shuffle by session: each task keeps one compact sketch per channel and
    stage and only sketches are exchanged, however many sessions the log holds.  Small counts are
    exact (the sketch lists values until it fills).
    """
    scoped = sessions_since(sessions, as_of, months)

    def distinct(c: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    counts = scoped.groupBy("acquisition_channel").agg(
        distinct(F.col("session_id")).alias("sessions"),
        *[distinct(F.when(F.col(flag) == 1, F.col("session_id"))).alias(name) for flag, name in FUNNEL_FLAGS],
    )
    return funnel_rates(counts)


def cart_abandonment(
    sessions: DataFrame,
    as_of: str | dt.datetime = "2026-07-01",
    months: int = 3,
    recoverable_share: float = 0.15,
) -> DataFrame:
    """Per-channel value of carts not ordered, split by the stage where they were lost.

    Sums run over rows (a repeated row counts again); a NULL cart value adds 0.  ``recoverable_share``
    of the abandoned value is reported as the recoverable estimate.
    """
    scoped = sessions_since(sessions, as_of, months)
    value = F.coalesce(money("cart_value"), F.lit(0).cast("decimal(18,2)"))
    cart, checkout, ordered = (F.col(c) == 1 for c in ("added_to_cart", "checkout_started", "order_placed"))
    abandoned = cart & ~ordered
    agg = scoped.groupBy("acquisition_channel").agg(
        F.sum(F.when(abandoned, value).otherwise(0)).alias("rev"),
        F.count(F.when(abandoned, 1)).alias("abandoned_sessions"),
        F.sum(F.when(cart & ~checkout, value).otherwise(0)).alias("pre"),
        F.sum(F.when(checkout & ~ordered, value).otherwise(0)).alias("at"),
    )
    rev = F.col("rev").cast("double")
    return agg.select(
        "acquisition_channel",
        round_half_up(rev, 2).alias("total_abandoned_revenue"),
        "abandoned_sessions",
        round_half_up(ratio(rev, "abandoned_sessions"), 2).alias("avg_abandoned_cart_value"),
        round_half_up(F.col("pre").cast("double"), 2).alias("lost_pre_checkout"),
        round_half_up(F.col("at").cast("double"), 2).alias("lost_at_checkout"),
        round_half_up(F.col("rev") * F.lit(recoverable_share).cast("decimal(10,6)"), 2).alias("recoverable_margin_est"),
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered'."""
    return orders.filter(F.col("order_status") == DELIVERED)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: exact sums of item price and freight, line count, and line value (price + freight)."""
    return items.groupBy("order_id").agg(
        F.sum(money("price")).alias("price_sum"),
        F.sum(money("freight_value")).alias("freight_sum"),
        F.count(F.lit(1)).alias("line_count"),
    ).withColumn("value_sum", F.col("price_sum") + F.col("freight_sum"))


def cohort_cells(keyed_months: DataFrame, key: str) -> DataFrame:
    """Cohort x month-offset counts of distinct keys from (key, month) rows.

    One shuffle on the key: each key keeps the set of months it was active in (bounded by the number
    of calendar months, however many orders a hot key places), its cohort is the smallest month,
    and exploding the set yields one row per active (cohort, month).
    """
    per_key = keyed_months.filter(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("month").alias("months"))
    active = per_key.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    return (
        active.groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .select(
            "cohort_month",
            months_crossed("cohort_month", "month").cast("int").alias("months_since_acquisition"),
            "active_customers",
        )
    )


def with_cohort_size(cells: DataFrame) -> DataFrame:
    """Attach each cohort's size (its active count at offset 0) to the cohort cells.

    The window runs over the aggregated cells (cohorts x offsets, bounded by months squared).
    """
    size = F.max(F.when(F.col("months_since_acquisition") == 0, F.col("active_customers")))
    return cells.withColumn("cohort_customers", size.over(Window.partitionBy("cohort_month")))


def cohort_retention(orders: DataFrame, buyers: DataFrame | None = None, key: str = "customer_id") -> DataFrame:
    """Monthly acquisition cohorts of delivered orders with active keys and retention % per month offset.

    ``key`` is ``customer_id`` of the orders, or ``customer_unique_id`` (the person) when ``buyers``
    is given: orders then take the person of their buyer row, and orders without one are left out.
    Only observed cells are returned; offset 0 always has retention 100.
    """
    delivered = delivered_orders(orders)
    if buyers is not None:
        delivered = delivered.join(buyers.select("customer_id", key), "customer_id", "inner")
    keyed = delivered.select(F.col(key), month_start("order_purchase_timestamp").alias("month"))
    cells = with_cohort_size(cohort_cells(keyed, key))
    return cells.select(
        "cohort_month",
        "cohort_customers",
        "months_since_acquisition",
        "active_customers",
        round_half_up(pct("active_customers", "cohort_customers"), 2).alias("retention_rate_pct"),
    )


def repeat_purchase_rate(
    buyers: DataFrame, orders: DataFrame, items: DataFrame, count_lines: bool = True
) -> DataFrame:
    """Repeat-purchase rate and lifetime spend per acquisition channel.

    Customers are ``buyers.customer_id`` with delivered orders that have item lines.  With
    ``count_lines`` an order with two lines already makes a repeat customer (the line count is the
    order count); otherwise distinct orders are counted.  Items are totalled per order before joining.
    """
    totals = order_item_totals(items)
    per_order = delivered_orders(orders).select("order_id", "customer_id").join(totals, "order_id", "inner")
    per_customer = (
        per_order.groupBy("customer_id")
        .agg(
            F.sum("value_sum").alias("total_spend"),
            (F.sum("line_count") if count_lines else F.count(F.lit(1))).alias("order_count"),
        )
        .join(buyers.select("customer_id", "acquisition_channel"), "customer_id", "inner")
    )
    repeat = F.col("order_count") >= 2
    agg = per_customer.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(repeat, 1)).alias("repeat_customers"),
        F.avg("total_spend").alias("ltv"),
        F.avg(F.when(repeat, F.col("total_spend"))).alias("repeat_ltv"),
    )
    return agg.select(
        "acquisition_channel",
        "total_customers",
        "repeat_customers",
        round_half_up(pct("repeat_customers", "total_customers"), 2).alias("repeat_purchase_rate_pct"),
        round_half_up(F.col("ltv"), 2).alias("avg_customer_ltv"),
        round_half_up(F.col("repeat_ltv"), 2).alias("repeat_customer_ltv"),
    )


def repeat_purchase_overall(orders: DataFrame, buyers: DataFrame, items: DataFrame) -> DataFrame:
    """Overall share of persons with two or more delivered orders, and mean lifetime spend.

    Spend per person sums the lines of their delivered orders (orders without lines add 0).  The
    person key may be hot (a reseller); the per-person aggregate is partially combined map-side.
    """
    totals = order_item_totals(items).select("order_id", "value_sum")
    per_order = (
        delivered_orders(orders)
        .select("order_id", "customer_id")
        .join(buyers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
        .join(totals, "order_id", "left")
    )
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("value_sum"), F.lit(0).cast("decimal(28,2)")).alias("spend"),
    )
    repeat = F.col("orders") >= 2
    agg = per_person.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(repeat, 1)).alias("repeat_customers"),
        F.avg("spend").alias("ltv"),
        F.avg(F.when(repeat, F.col("spend"))).alias("rltv"),
    )
    return agg.select(
        "customers",
        "repeat_customers",
        round_half_up(pct("repeat_customers", "customers"), 2).alias("repeat_rate_pct"),
        round_half_up("ltv", 2).alias("avg_ltv"),
        round_half_up("rltv", 2).alias("repeat_ltv"),
    )


def weekly_revenue(
    orders: DataFrame, items: DataFrame, as_of: str | dt.datetime = "2026-01-01", months: int = 6
) -> DataFrame:
    """Weekly delivered-order revenue over the trailing ``months`` with growth over the previous week present.

    Only lines of orders inside the window are read into the per-order totals (semi join first);
    the week-over-week window runs over the weekly aggregate (one row per week), never over rows.
    """
    cutoff = _since_months(as_of, months)
    scoped = delivered_orders(orders).filter(F.col("order_purchase_timestamp") >= ntz_literal(cutoff)).select(
        "order_id", "customer_id", week_start("order_purchase_timestamp").alias("week_start")
    )
    lines = items.join(scoped.select("order_id"), "order_id", "left_semi")
    per_order = scoped.join(order_item_totals(lines), "order_id", "inner")
    weekly = per_order.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("value_sum").alias("revenue"),
        F.sum("line_count").alias("lines"),
    )
    prev = F.lag("revenue").over(Window.orderBy("week_start"))
    revenue = F.col("revenue").cast("double")
    return weekly.select(
        "week_start",
        "total_orders",
        "unique_customers",
        round_half_up(revenue, 2).alias("gross_revenue"),
        round_half_up(ratio(F.col("revenue"), F.col("lines")), 2).alias("avg_order_value"),
        round_half_up(pct(F.col("revenue") - prev, prev), 2).alias("wow_revenue_growth_pct"),
    )


def _delivered_with_dates(orders: DataFrame) -> DataFrame:
    return (
        delivered_orders(orders)
        .filter(F.col("order_delivered_customer_date").isNotNull())
        .select(
            "order_id",
            F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).alias("days"),
            F.when(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), 1)
            .otherwise(0)
            .alias("on_time"),
        )
    )


def seller_delivery(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, min_orders: int = 10, per_order: bool = False
) -> DataFrame:
    """Seller delivery scorecard for sellers with at least ``min_orders`` distinct delivered orders.

    Default (``per_order=False``) weighs the joined rows item line x review, so on-time % can exceed
    100; ``per_order=True`` counts each order once per seller and each distinct review once.  Both
    are computed from per-(seller, order) and per-order aggregates, so the line x review product
    is never materialised; the arithmetic is on integers and therefore exact.
    """
    lines = items.groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    if per_order:
        rv = reviews.select("order_id", "review_id", "review_score").dropDuplicates(["order_id", "review_id"])
    else:
        rv = reviews.select("order_id", "review_score")
    review_stats = rv.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
    )
    joined = (
        lines.join(_delivered_with_dates(orders), "order_id", "inner")
        .join(review_stats, "order_id", "left")
        .fillna(0, ["n_reviews", "score_sum", "score_n"])
    )
    if per_order:
        rows, lw = F.lit(1), F.lit(1)
    else:
        rows = F.col("n_lines") * F.greatest(F.col("n_reviews"), F.lit(1))
        lw = F.col("n_lines")
    agg = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(rows).alias("rows"),
        F.sum(rows * F.col("days")).alias("days_sum"),
        F.sum(rows * F.col("on_time")).alias("on_time_deliveries"),
        F.sum(lw * F.col("score_sum")).alias("score_sum"),
        F.sum(lw * F.col("score_n")).alias("score_n"),
    )
    return agg.filter(F.col("total_orders") >= min_orders).select(
        "seller_id",
        "total_orders",
        round_half_up(ratio("days_sum", "rows"), 1).alias("avg_delivery_days"),
        F.col("on_time_deliveries").cast("long").alias("on_time_deliveries"),
        round_half_up(pct("on_time_deliveries", "total_orders"), 2).alias("on_time_delivery_pct"),
        round_half_up(ratio("score_sum", "score_n"), 2).alias("avg_review_score"),
    )


def seller_delivery_trend(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly delivery performance per seller, with the change of on-time % since its previous month present.

    Delivered orders with a delivery date, each counted once per seller, by purchase month: orders,
    mean delivery days (midnights from purchase to delivery), on-time orders and on-time %.  The
    window runs over the per-seller monthly aggregate (at most one row per calendar month).
    """
    seller_orders = items.select("seller_id", "order_id").dropDuplicates()
    dated = (
        delivered_orders(orders)
        .filter(F.col("order_delivered_customer_date").isNotNull())
        .select("order_id", month_start("order_purchase_timestamp").alias("month"),
                F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).alias("days"),
                F.when(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), 1).otherwise(0)
                .alias("on_time"))
    )
    monthly = seller_orders.join(dated, "order_id", "inner").groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("days").alias("days_sum"),
        F.sum("on_time").alias("on_time_orders"),
    )
    on_time_pct = pct("on_time_orders", "orders")
    prev = Window.partitionBy("seller_id").orderBy("month")
    return monthly.select(
        "seller_id", "month", "orders", ratio("days_sum", "orders").alias("avg_delivery_days"),
        F.col("on_time_orders").cast("long").alias("on_time_orders"), on_time_pct.alias("on_time_pct"),
    ).withColumn("on_time_change_pts", F.col("on_time_pct") - F.lag("on_time_pct").over(prev))


def weekly_funnel_trend(sessions: DataFrame) -> DataFrame:
    """Weekly funnel per channel: sessions, carts, orders, overall conversion % and its change in
    points since the channel's previous week with sessions.

    Sessions are counted once (reduced to one row per channel, week and session first); the window
    runs over the weekly per-channel aggregate.
    """
    per_session = sessions.groupBy(
        "acquisition_channel", week_start("session_date").alias("week_start"), "session_id"
    ).agg(
        F.max(F.when(F.col("added_to_cart") == 1, 1).otherwise(0)).alias("cart"),
        F.max(F.when(F.col("order_placed") == 1, 1).otherwise(0)).alias("ordered"),
    )
    weekly = per_session.groupBy("acquisition_channel", "week_start").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("cart").cast("long").alias("cart_adds"),
        F.sum("ordered").cast("long").alias("orders"),
    ).withColumn("cvr_pct", pct("orders", "sessions"))
    prev = Window.partitionBy("acquisition_channel").orderBy("week_start")
    return weekly.withColumn("cvr_change_pts", F.col("cvr_pct") - F.lag("cvr_pct").over(prev))


def funnel_by_landing_week(sessions: DataFrame) -> DataFrame:
    """Funnel of each later week for the users who first appeared in the same week.

    One row per ``cohort_week`` and ``weeks_since_landing`` with sessions: users of the cohort, active users,
    distinct sessions, sessions that reached each stage, users with an order, and conversion per session and
    per cohort user.  Repeated rows count once.  Sessions are totalled per user and week first, so the window
    that finds a user's first week holds one row per week.
    """
    per_session = sessions.groupBy("user_id", week_start("session_date").alias("week"), "session_id").agg(
        *[F.max(F.when(F.col(flag) == 1, 1).otherwise(0)).alias(name) for flag, name in FUNNEL_FLAGS]
    )
    stages = [name for _, name in FUNNEL_FLAGS]
    per_user = per_session.groupBy("user_id", "week").agg(F.count(F.lit(1)).alias("sessions"), *[F.sum(c).alias(c) for c in stages])
    landed = per_user.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    weekly = landed.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since_landing")).agg(
        F.count(F.lit(1)).alias("active_users"), *[F.sum(c).alias(c) for c in ("sessions", *stages)],
        F.count(F.when(F.col("orders") > 0, 1)).alias("buyers"),
    )
    users = F.max(F.when(F.col("weeks_since_landing") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return weekly.withColumn("cohort_users", users).select(
        "cohort_week", "weeks_since_landing", "cohort_users", "active_users", "sessions", *stages, "buyers",
        round_half_up(pct("orders", "sessions"), 2).alias("overall_cvr_pct"),
        round_half_up(pct("buyers", "cohort_users"), 2).alias("cohort_conversion_pct"),
    )
