"""Marketing channels: each order shared among all channels that brought its user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def channel_attribution(sessions: DataFrame, days: int = 30) -> DataFrame:
    """Direct and shared orders and order value per acquisition channel.

    Sessions that repeat a ``session_id`` count once.  An order's touches are all sessions of its user from
    ``days`` before it up to its own day; each gets an equal share.  Sessions are not paired with orders:
    running sums over each user's days give every order its number of touches and every session its shares,
    so a user with very many sessions costs no more than their number.
    """
    once = sessions.dropDuplicates(["session_id"]).select(
        "user_id", "acquisition_channel", F.unix_date("session_date").alias("day"), F.col("order_placed") == 1,
        F.when(F.col("order_placed") == 1, F.coalesce("cart_value", F.lit(0.0))).alias("value"),
    ).toDF("user_id", "acquisition_channel", "day", "ordered", "value")
    by_day = once.groupBy("user_id", "acquisition_channel", "day").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("ordered").alias("orders"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")
    )
    user = Window.partitionBy("user_id").orderBy("day")
    touches = F.sum("sessions").over(user.rangeBetween(-days, 0))
    shares = by_day.withColumn("touches", touches).select(
        "*", *(F.sum(F.col(c) / F.col("touches")).over(user.rangeBetween(0, days)).alias(f"{c}_share") for c in ("orders", "value"))
    )
    # A user's orders of a day are touched by each channel that the user came by in time.
    orders = by_day.groupBy("user_id", "day").agg(F.sum("orders").alias("touched")).where("touched > 0")
    visits = by_day.select("user_id", "acquisition_channel", "day", F.lit(0).cast("long").alias("touched"), F.lit(1).alias("visit"))
    channels = by_day.select("user_id", "acquisition_channel").distinct()
    asked = orders.join(channels, "user_id").select("user_id", "acquisition_channel", "day", "touched", F.lit(0).alias("visit"))
    seen = Window.partitionBy("user_id", "acquisition_channel").orderBy("day").rangeBetween(-days, 0)
    touched = (
        visits.unionByName(asked).withColumn("seen", F.sum("visit").over(seen)).where("seen > 0")
        .groupBy("acquisition_channel").agg(F.sum("touched").alias("touched_orders"))
    )
    direct = shares.groupBy("acquisition_channel").agg(
        F.sum("orders").alias("direct_orders"), F.sum("value").alias("direct_value"),
        F.sum(F.col("sessions") * F.col("orders_share")).alias("shared_orders"),
        F.sum(F.col("sessions") * F.col("value_share")).alias("shared_value"),
    )
    joined = direct.alias("d").join(touched.alias("t"), F.col("d.acquisition_channel").eqNullSafe(F.col("t.acquisition_channel")))
    return joined.where("touched_orders > 0").select(
        "d.acquisition_channel", "direct_orders", "direct_value", "touched_orders", "shared_orders", "shared_value"
    )
