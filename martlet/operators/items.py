"""Product items carried by events and their divisions.

An item-bearing event names its products in one of five comma-separated list
columns, chosen by event type; web-view page views fall back to the `url`.
By default all five lists are read side by side: a
row yields as many items as its longest list, NULL where its own list is
shorter (the `url` repeats), and nothing when every list is NULL.  With
`own_list=True` only the event's own list is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.config import PDP_WEBVIEW
from martlet.functions.rules import DEFAULT_DIVISION, division_of

ITEM_LIST_COLUMNS = ("line_items", "item_id", "line_item_id", "sku", "product_family")

# Lower-cased event name -> list column holding its items.
ITEM_SOURCES = (
    (("ecommerce_purchase",), "line_items"),
    (("add_to_cart", "carousel_item_click", "carousel_item_view", "pdp_detail_view", "view_item"), "item_id"),
    (("add_to_cart_click", "buy_now"), "line_item_id"),
    (("webview_event",), "sku"),
    (("web_analytics_event",), "product_family"),
)
# Names whose rows carry items regardless of the web-view page.
ITEM_EVENT_NAMES = (
    "ecommerce_purchase",
    "add_to_cart",
    "carousel_item_click",
    "carousel_item_view",
    "pdp_detail_view",
    "view_item",
    "add_to_cart_click",
    "buy_now",
)


def is_item_row(lname: Column, lwebview: Column) -> Column:
    return F.coalesce(lname.isin(*ITEM_EVENT_NAMES) | (lwebview == PDP_WEBVIEW), F.lit(False))


def _split(c: str) -> Column:
    return F.split(F.col(c), ",", -1)


def item_array(lname: Column, lwebview: Column, own_list: bool = False) -> Column:
    """Items of one row as an array (see the module docstring for the two readings)."""
    chosen = None
    for names, col in ITEM_SOURCES:
        pred = lname.isin(*names)
        chosen = F.when(pred, _split(col)) if chosen is None else chosen.when(pred, _split(col))
    use_url = F.coalesce(~lname.isin(*[n for names, _ in ITEM_SOURCES for n in names]), F.lit(True)) & (
        lwebview == PDP_WEBVIEW
    )
    if own_list:
        url_items = F.when(F.col("url").isNotNull(), F.array(F.col("url")))
        return F.when(use_url, url_items).otherwise(chosen)
    sizes = [F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(_split(c))) for c in ITEM_LIST_COLUMNS]
    n = F.greatest(*sizes)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.when(use_url, F.transform(positions, lambda i: F.col("url"))).otherwise(
        F.transform(positions, lambda i: F.get(chosen, i))
    )


def explode_event_items(window_rows: DataFrame, own_list: bool = False) -> DataFrame:
    """Distinct (event time, stored name, device, item) of the item-bearing window rows.

    Notification rows are not removed first: any row can carry items.
    """
    lname, lwv = F.lower("event_name"), F.lower("webview_event_name")
    return (
        window_rows.filter(is_item_row(lname, lwv))
        .select(
            "max_event_timestamp_micros",
            "event_name",
            "app_instance_id",
            F.explode(item_array(lname, lwv, own_list)).alias("item"),
        )
        .distinct()
    )


def classify_division(items: DataFrame) -> DataFrame:
    """Division of every distinct item, NULL included."""
    return items.select("item").distinct().select("item", division_of("item").alias("product_division"))


def item_divisions(items: DataFrame, per_item: bool = True) -> DataFrame:
    """Items keyed for the event join: identity (time, lower-cased name, device).

    With `per_item=False` only the distinct divisions per identity are kept, which
    is all that survives the later de-duplication and makes the join side smaller.
    NULL devices and names can never match and are dropped here.
    """
    keyed = items.filter(F.col("app_instance_id").isNotNull() & F.col("event_name").isNotNull()).select(
        F.col("max_event_timestamp_micros").alias("_i_ts"),
        F.lower("event_name").alias("_i_name"),
        F.col("app_instance_id").alias("_i_device"),
        F.col("item"),
        division_of("item").alias("product_division"),
    )
    if not per_item:
        keyed = keyed.select("_i_ts", "_i_name", "_i_device", "product_division").distinct()
    return keyed


def attach_item_divisions(events: DataFrame, keyed_items: DataFrame) -> DataFrame:
    """Left join normalized events to their items; unmatched rows get Others.

    `events` must be normalized (lower-cased `event_name`).  One output row per
    event row and matching item (or distinct division, see :func:`item_divisions`).
    """
    cond = (
        (F.col("max_event_timestamp_micros") == F.col("_i_ts"))
        & (F.col("event_name") == F.col("_i_name"))
        & (F.col("app_instance_id") == F.col("_i_device"))
    )
    joined = events.join(keyed_items, cond, "left")
    return joined.withColumn("product_division", F.coalesce("product_division", F.lit(DEFAULT_DIVISION))).drop(
        "_i_ts", "_i_name", "_i_device", "item"
    )
