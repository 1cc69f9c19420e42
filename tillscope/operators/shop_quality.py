"""Faults in the online-shop tables that distort reports: each failing row is listed by its key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.commerce import delivered_orders

#: Each check, by the table whose rows it judges.
CHECKS = {
    "no_buyer": "shop_orders",
    "no_items": "shop_orders",
    "no_delivery_date": "shop_orders",
    "dates_out_of_order": "shop_orders",
    "item_without_order": "order_items",
    "review_without_order": "order_reviews",
    "several_reviews": "order_reviews",
    "shared_review_id": "order_reviews",
    "untidy_city": "buyers",
}
KEYS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_reviews": ["order_id", "review_id"],
    "buyers": ["customer_id"],
}
DATES_IN_ORDER = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def failing_rows(orders: DataFrame, buyers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per check and failing row: ``check_name`` and the row's key columns (NULL where its table has none).

    A row can fail several checks.  Dates are out of order if any known one is earlier than a known one
    before it.  A city is untidy if it has capitals or white space around it.
    """
    dates = F.array_compact(F.array(*DATES_IN_ORDER))
    by_order = reviews.groupBy("order_id").count().filter("count > 1")
    by_review = reviews.groupBy("review_id").agg(F.min("order_id").alias("first"), F.max("order_id").alias("last")).filter("first <> last")
    city = F.col("customer_city")
    failing = {
        "no_buyer": orders.join(buyers, "customer_id", "left_anti"),
        "no_items": orders.join(items, "order_id", "left_anti"),
        "no_delivery_date": delivered_orders(orders).filter(F.col("order_delivered_customer_date").isNull()),
        "dates_out_of_order": orders.filter(dates != F.sort_array(dates)),
        "item_without_order": items.join(orders, "order_id", "left_anti"),
        "review_without_order": reviews.join(orders, "order_id", "left_anti"),
        "several_reviews": reviews.join(by_order, "order_id", "left_semi"),
        "shared_review_id": reviews.join(by_review, "review_id", "left_semi"),
        "untidy_city": buyers.filter((F.lower(city) != city) | city.rlike(r"(?U)^\s|\s$")),
    }
    keyed = [rows.select(F.lit(name).alias("check_name"), *KEYS[CHECKS[name]]) for name, rows in failing.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), keyed)
