"""Reports on devices and products, straight from the event log.

All names compare lower-cased.  Repeated rows change nothing in any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import (
    ACTIVE_EVENT,
    ADD_TO_CART_EVENTS,
    HISTORY_EVENTS,
    INSTALL_EVENTS,
    PDP_EVENTS,
    PURCHASE_EVENTS,
    ReportWindow,
)
from martlet.schema import EVENT_COLUMNS
from martlet.sources.events import event_day, window_events

BLANKS = " \t\n\r"
#: The column that lists the items of each kind of event.
ITEM_COLUMNS = {
    "line_items": PURCHASE_EVENTS,
    "item_id": ("add_to_cart", "carousel_item_click", "carousel_item_view", "pdp_detail_view", "view_item"),
    "line_item_id": ("add_to_cart_click", "buy_now"),
}


def _named(names: tuple[str, ...]) -> Column:
    return F.coalesce(F.lower("event_name").isin(*names), F.lit(False))


def _items(*names: str) -> Column:
    """The different items of an event with one of these names; null for others."""
    out = None
    for column, events in ITEM_COLUMNS.items():
        listed = F.transform(F.split(column, ","), lambda x: F.lower(F.btrim(x, F.lit(BLANKS))))
        chosen = _named(tuple(x for x in events if x in names))
        out = F.when(chosen, listed) if out is None else out.when(chosen, listed)
    return F.array_distinct(F.filter(out, lambda x: x != ""))


def tagging_coverage(events: DataFrame) -> DataFrame:
    """Events and missing tags for each day and event name.

    Exact repeats are recognised by a fingerprint of all columns, so that the wide
    rows are not shuffled.
    """
    columns = [F.col(c) for c in EVENT_COLUMNS]
    whole = [*columns, *[c.isNull() for c in columns]]

    def missing(column: str, names: tuple[str, ...] | None = None) -> Column:
        blank = F.coalesce(F.btrim(F.col(column), F.lit(BLANKS)) == "", F.lit(True))
        return blank if names is None else _named(names) & blank

    tags = {
        "missing_device": missing("app_instance_id"),
        "missing_session": missing("max_session_id"),
        "missing_platform": missing("platform"),
        "missing_items": F.greatest(*[missing(c, names) for c, names in ITEM_COLUMNS.items()]),
        "missing_order": missing("transaction_id", PURCHASE_EVENTS),
        "missing_amount": missing("value", PURCHASE_EVENTS),
    }
    rows = events.select(
        "event_date",
        F.lower("event_name").alias("event_name"),
        F.xxhash64(*whole).alias("fingerprint"),
        F.hash(*whole).alias("check"),
        *[x.alias(name) for name, x in tags.items()],
    ).distinct()
    return rows.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(F.col(name)).alias(name) for name in tags]
    )


def install_retention(events: DataFrame) -> DataFrame:
    """Devices of each install day that are active so many days later."""
    rows = events.select("app_instance_id", event_day("event_date").alias("day"), "event_name").dropna(
        subset=["app_instance_id", "day"]
    )
    installs = rows.filter(_named(INSTALL_EVENTS)).groupBy("app_instance_id").agg(F.min("day").alias("installed"))
    active = rows.filter(_named((ACTIVE_EVENT,))).select("app_instance_id", "day").distinct()
    cohorts = installs.groupBy("installed").agg(F.count(F.lit(1)).alias("cohort_devices"))
    seen = (
        active.join(installs, "app_instance_id")
        .filter("day >= installed")
        .groupBy("installed", F.date_diff("day", "installed").alias("days_since_install"))
        .agg(F.count(F.lit(1)).alias("active_devices"))
    )
    first_days = cohorts.select("installed", F.lit(0).alias("days_since_install"), F.lit(0).cast("bigint"))
    return (
        seen.union(first_days)
        .groupBy("installed", "days_since_install")
        .agg(F.max("active_devices").alias("active_devices"))
        .join(cohorts, "installed")
        .select(
            F.date_format("installed", "yyyy-MM-dd").alias("install_date"),
            "days_since_install",
            "cohort_devices",
            "active_devices",
        )
    )


def rolling_active_users(events: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Devices active within the last 1, 7 and 28 days of every day, by platform.

    Each active day covers the days after it; what a device covers is merged to
    stretches, which add one where they begin and take it away where they end.  A
    running sum over these changes gives every day's exact count, without a row for
    each device and day.  Days are listed while the longest span has devices, up to
    the last day of the log.
    """
    active = events.filter(_named((ACTIVE_EVENT,)) & F.col("app_instance_id").isNotNull()).select(
        "platform", "app_instance_id", event_day("event_date").alias("day")
    )
    days = (
        active.filter("day is not null")
        .groupBy("platform", "app_instance_id")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
        .select("platform", "days", F.posexplode("days").alias("place", "day"))
        .select(
            "platform",
            "day",
            F.date_diff("day", F.get("days", F.col("place") - 1)).alias("since"),
            F.date_diff(F.get("days", F.col("place") + 1), "day").alias("until"),
        )
    )
    changes = []
    for n, span in enumerate(spans):
        for edge, gap, sign in ((F.col("day"), "since", 1), (F.date_add("day", span), "until", -1)):
            alone = F.col(gap).isNull() | (F.col(gap) > span)
            change = [F.lit(sign if i == n else 0).alias(f"change_{i}") for i in range(len(spans))]
            changes.append(F.when(alone, F.struct(edge.alias("day"), *change)))
    daily = (
        days.select("platform", F.explode(F.array_compact(F.array(*changes))).alias("c"))
        .groupBy("platform", "c.day")
        .agg(*[F.sum(f"c.change_{i}").alias(f"change_{i}") for i in range(len(spans))])
    )
    by_day = Window.partitionBy("platform").orderBy("day")
    names = [f"active_{n}_day{'s' if n > 1 else ''}" for n in spans]
    counts = daily.select(
        "platform",
        "day",
        F.lead("day").over(by_day).alias("next"),
        *[F.sum(f"change_{i}").over(by_day).alias(name) for i, name in enumerate(names)],
    ).filter(F.col(names[spans.index(max(spans))]) > 0)
    listed = counts.withColumn("day", F.explode(F.sequence("day", F.date_sub("next", 1))))
    last = active.agg(F.max("day").alias("last"))
    return listed.join(last, F.col("day") <= F.col("last")).select(
        F.date_format("day", "yyyy-MM-dd").alias("event_date"), "platform", *names
    )


def abandoned_carts(events: DataFrame, window: ReportWindow) -> DataFrame:
    """Items that a device carted in the window and has not bought since."""
    inside = event_day("event_date").between(F.lit(window.start), F.lit(window.end))
    carted, bought = _named(ADD_TO_CART_EVENTS) & inside, _named(PURCHASE_EVENTS)
    time = F.col("max_event_timestamp_micros")
    return (
        events.filter((carted | bought) & F.col("app_instance_id").isNotNull())
        .select(
            "app_instance_id",
            F.when(carted, F.struct(time.alias("at"), "user_id")).alias("cart"),
            F.when(bought, time).alias("bought"),
            F.explode(_items(*ADD_TO_CART_EVENTS, *PURCHASE_EVENTS)).alias("item"),
        )
        .groupBy("app_instance_id", "item")
        .agg(F.max("cart").alias("cart"), F.max("bought").alias("bought"))
        .filter(F.col("cart").isNotNull() & (F.col("bought").isNull() | (F.col("cart.at") > F.col("bought"))))
        .select("app_instance_id", "item", F.col("cart.at").alias("last_cart_micros"), F.col("cart.user_id").alias("user_id"))
    )


def product_funnel(events: DataFrame, window: ReportWindow) -> DataFrame:
    """Visits that viewed, carted and ordered each product, by day."""
    steps = {"pdp_visit": PDP_EVENTS, "add_to_cart_visit": ADD_TO_CART_EVENTS, "order_visit": PURCHASE_EVENTS}
    visits = (
        window_events(events, window)
        .select(
            "event_date",
            "max_session_id",
            F.explode(_items(*[x for names in steps.values() for x in names])).alias("item"),
            *[_named(names).alias(step) for step, names in steps.items()],
        )
        .groupBy("event_date", "item", "max_session_id")
        .agg(*[F.max(step).alias(step) for step in steps])
    )
    known = F.col("max_session_id").isNotNull()
    return visits.groupBy("event_date", "item").agg(*[F.count_if(F.col(step) & known).alias(step) for step in steps])


def buyer_segment() -> Column:
    """Business type of a purchase row."""
    return F.when(F.col("currentmode") == "b2b", "SMB").when(F.col("store_id").isNotNull(), "EPP").otherwise("B2C")


def buyer_history(events: DataFrame, years: int = 2) -> DataFrame:
    """New and returning buyers of each day, judged by the purchases of the years before it.

    Only a device's latest earlier purchase decides, so each buyer's days are
    sorted once instead of being joined with each other.
    """
    earlier = F.col("event_name").isin(*HISTORY_EVENTS) & F.col("line_items").isNotNull()
    key = ["app_instance_id", "platform", "biz_type"]
    days = (
        events.filter(_named(PURCHASE_EVENTS) & F.col("app_instance_id").isNotNull())
        .select("app_instance_id", "platform", buyer_segment().alias("biz_type"), event_day("event_date").alias("day"), earlier.alias("counts"))
        .filter("day is not null")
        .groupBy(*key, "day")
        .agg(F.max("counts").alias("counts"))
    )
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("counts"), F.col("day"))).over(before)
    returning = F.coalesce((latest >= F.add_months("day", -12 * years)) & F.col("platform").isNotNull(), F.lit(False))
    return (
        days.select(F.date_format("day", "yyyy-MM-dd").alias("event_date"), "platform", "biz_type", returning.alias("returning"))
        .groupBy("event_date", "platform", "biz_type")
        .agg(
            F.count_if(~F.col("returning")).alias("new_ordered_visitor"),
            F.count_if("returning").alias("exist_ordered_visitor"),
        )
    )
