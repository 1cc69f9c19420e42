"""Declared schemas of the input tables (no schema inference on production reads)."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _I, _S = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSACTIONS = _struct(
    ("transaction_id", _L), ("account_id", _L), ("transaction_time", _TS), ("amount", _D),
    ("is_fraud", _I), ("is_recovered", _I), ("flagged_time", _TS), ("resolved_time", _TS),
)
CHARGEBACKS = _struct(
    ("chargeback_id", _L), ("transaction_id", _L), ("chargeback_amount", _D), ("is_recovered", _I),
    ("filed_at", _TS),
)
FRAUD_ALERTS = _struct(
    ("alert_id", _L), ("transaction_type", _S), ("amount", _D), ("fraud_score", _D), ("alert_outcome", _S),
    ("alert_date", _TS), ("case_id", _L), ("priority_tier", _S), ("opened_at", _TS), ("resolved_at", _TS),
)
CARD_FEATURES = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
CARD_TRANSACTIONS = _struct(*[(c, _D) for c in CARD_FEATURES], ("Class", _I))
CARD_HISTORY = _struct(("record_id", _L), *[(c, _D) for c in CARD_FEATURES], ("Class", _I))
INVOICE_LINES = _struct(
    ("invoice", _S), ("stock_code", _S), ("description", _S), ("quantity", _L), ("invoice_date", _TS),
    ("price", _D), ("customer_id", _L), ("country", _S),
)
WEB_SESSIONS = _struct(
    ("session_id", _S), ("user_id", _S), ("session_date", _DATE), ("acquisition_channel", _S),
    ("viewed_product", _I), ("added_to_cart", _I), ("checkout_started", _I), ("order_placed", _I),
    ("cart_value", _D),
)
SHOP_ORDERS = _struct(
    ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS), ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)
BUYERS = _struct(
    ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S), ("customer_city", _S),
    ("customer_state", _S), ("acquisition_channel", _S),
)
ORDER_ITEMS = _struct(
    ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S), ("shipping_limit_date", _TS),
    ("price", _D), ("freight_value", _D),
)
ORDER_REVIEWS = _struct(
    ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
    ("review_comment_message", _S), ("review_creation_date", _TS), ("review_answer_timestamp", _TS),
)
AB_ASSIGNMENTS = _struct(("test_name", _S), ("test_variant", _S), ("user_id", _S), ("assigned_at", _TS))
SUBSCRIBERS = _struct(
    ("customerID", _S), ("gender", _S), ("SeniorCitizen", _I), ("Partner", _S), ("Dependents", _S), ("tenure", _I),
    ("PhoneService", _S), ("MultipleLines", _S), ("InternetService", _S), ("OnlineSecurity", _S),
    ("OnlineBackup", _S), ("DeviceProtection", _S), ("TechSupport", _S), ("StreamingTV", _S),
    ("StreamingMovies", _S), ("Contract", _S), ("PaperlessBilling", _S), ("PaymentMethod", _S),
    ("MonthlyCharges", _D), ("TotalCharges", _S), ("Churn", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "chargebacks": CHARGEBACKS,
    "fraud_alerts": FRAUD_ALERTS,
    "card_transactions": CARD_TRANSACTIONS,
    "card_history": CARD_HISTORY,
    "invoice_lines": INVOICE_LINES,
    "web_sessions": WEB_SESSIONS,
    "shop_orders": SHOP_ORDERS,
    "buyers": BUYERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": ORDER_REVIEWS,
    "ab_assignments": AB_ASSIGNMENTS,
    "subscribers": SUBSCRIBERS,
}

SHOP_TABLES = ["shop_orders", "order_items", "buyers", "order_reviews", "web_sessions", "ab_assignments"]
