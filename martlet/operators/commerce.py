"""Orders, revenue, carts and purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import ADD_TO_CART_EVENTS, CART_ATTRIBUTED_EVENTS, HISTORY_EVENTS, ORDER_EVENT, PURCHASE_EVENTS
from martlet.functions.amounts import order_amount
from martlet.functions.rules import DEFAULT_DIVISION, history_biz_type_of


def transaction_revenue(window_rows: DataFrame) -> DataFrame:
    """One row per transaction id (NULL is one group) of exact `ecommerce_purchase` rows:
    the greatest account and, independently, the greatest amount."""
    return (
        window_rows.filter(F.col("event_name") == ORDER_EVENT)
        .groupBy("transaction_id")
        .agg(F.max("user_id").alias("user_id"), F.max(order_amount(F.col("value"))).alias("revenue"))
    )


def attach_revenue(events: DataFrame, txns: DataFrame) -> DataFrame:
    """Replace each row's transaction id by the matching order's (same id and account) and
    add its amount; both NULL when nothing matches, for any event type."""
    t = txns.select(
        F.col("transaction_id").alias("_t_id"), F.col("user_id").alias("_t_user"), F.col("revenue")
    ).filter(F.col("_t_id").isNotNull() & F.col("_t_user").isNotNull())
    joined = events.join(
        t, (events["transaction_id"] == t["_t_id"]) & (events["user_id"] == t["_t_user"]), "left"
    )
    return joined.withColumn("transaction_id", F.col("_t_id")).drop("_t_id", "_t_user")


def first_add_to_cart(rows: DataFrame, biz_col: str = "biz_type") -> DataFrame:
    """Earliest add-to-cart time per date, session, business type, division and channel."""
    return (
        rows.filter(F.col("event_name").isin(*ADD_TO_CART_EVENTS))
        .groupBy(
            "event_date",
            "unique_session_id",
            F.col(biz_col).alias("biz_type"),
            "product_division",
            "channel_group3",
        )
        .agg(F.min("max_event_timestamp_micros").alias("atc_time"))
    )


def attribute_cart_division(rows: DataFrame, carts: DataFrame) -> DataFrame:
    """Join rows to their session's first-add-to-cart rows on date, session and
    (second-pass) business type.  Cart and checkout page views take the cart's
    division (Others without a cart); other events keep their own.  A row joins
    once per matching cart row, or once with NULL `atc_time`."""
    c = carts.select(
        F.col("event_date").alias("_c_date"),
        F.col("unique_session_id").alias("_c_session"),
        F.col("biz_type").alias("_c_biz"),
        F.col("product_division").alias("_c_division"),
        "atc_time",
    )
    joined = rows.join(
        c,
        (rows["event_date"] == c["_c_date"])
        & (rows["unique_session_id"] == c["_c_session"])
        & (rows["biz_type"] == c["_c_biz"]),
        "left",
    )
    division = F.when(
        F.col("event_name").isin(*CART_ATTRIBUTED_EVENTS), F.coalesce("_c_division", F.lit(DEFAULT_DIVISION))
    ).otherwise(F.coalesce("product_division", F.lit(DEFAULT_DIVISION)))
    return joined.withColumn("product_division", division).drop("_c_date", "_c_session", "_c_biz", "_c_division")


def history_rows(lookback_rows: DataFrame) -> DataFrame:
    """Past purchases of the lookback range: exact purchase names with a non-NULL item list."""
    return lookback_rows.filter(F.col("event_name").isin(*HISTORY_EVENTS) & F.col("line_items").isNotNull()).select(
        "event_date",
        "platform",
        history_biz_type_of(F.col("currentmode"), F.col("store_id")).alias("biz_type"),
        "app_instance_id",
        "max_event_time_pst",
    )


def purchase_days(rows: DataFrame) -> DataFrame:
    """One row per (day, platform, history business type, device) with a past purchase.

    The small daily table that purchase history needs: ingestion writes it next to
    the event table (partitioned by `event_day`), so the two-year lookback of a
    report reads a few bytes per device-day instead of rescanning the log.
    """
    return (
        history_rows(rows)
        .select("event_date", "platform", "biz_type", "app_instance_id")
        .distinct()
        .withColumn("event_day", F.to_date("event_date", "yyyy-MM-dd"))
    )


def purchase_history(lookback_rows: DataFrame) -> DataFrame:
    """One row per purchase day, platform, business type and device (NULLs form groups)."""
    return (
        history_rows(lookback_rows)
        .groupBy("event_date", "platform", "biz_type", "app_instance_id")
        .agg(F.count_distinct("max_event_time_pst").alias("event_count"))
    )


def attach_purchase_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Join each row to every purchase day of its device, platform and business type
    (no date condition); unmatched rows appear once with `history_date` NULL."""
    h = history.select(
        F.col("app_instance_id").alias("_h_device"),
        F.col("platform").alias("_h_platform"),
        F.col("biz_type").alias("_h_biz"),
        F.col("event_date").alias("history_date"),
    )
    return rows.join(
        h,
        (rows["app_instance_id"] == h["_h_device"])
        & (rows["platform"] == h["_h_platform"])
        & (rows["biz_type"] == h["_h_biz"]),
        "left",
    ).drop("_h_device", "_h_platform", "_h_biz")


PURCHASE_COUNT_KEYS = (
    "event_date",
    "app_instance_id",
    "biz_type",
    "platform",
    "product_division",
    "event_name",
    "max_event_timestamp_micros",
)


def purchase_multiplicity(rows: DataFrame, keys=PURCHASE_COUNT_KEYS) -> DataFrame:
    """`purchase_count`: purchase rows sharing the key columns (NULL equal to NULL);
    NULL on other events.  The key holds the event's exact timestamp, so window
    partitions stay tiny whatever the skew of devices or sessions."""
    w = Window.partitionBy(*keys)
    is_purchase = F.col("event_name").isin(*PURCHASE_EVENTS)
    return rows.withColumn("purchase_count", F.when(is_purchase, F.count(F.lit(1)).over(w)))
