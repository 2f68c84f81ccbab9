"""Reports on single orders: what the traffic report shows of them, and which
campaigns brought the buyers in.

An order is a transaction id on a row with either purchase name in the window.
Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import ORDER_EVENT, PURCHASE_EVENTS, ReportWindow
from martlet.functions.amounts import order_amount
from martlet.functions.rules import CHANNEL_RULES, DEFAULT_CHANNEL, channel_of
from martlet.plans.fact import EventFact
from martlet.sources.events import window_events

#: Exact text of an amount before it is rounded.
EXACT = "decimal(38,10)"
DAY_MICROS = 24 * 3600 * 10**6


def _purchases(rows: DataFrame) -> DataFrame:
    """Purchase rows with their exact amounts."""
    named = rows.filter(F.lower("event_name").isin(*PURCHASE_EVENTS))
    return named.withColumn("amount", order_amount(F.col("value"), kind=EXACT))


def placed_orders(rows: DataFrame) -> DataFrame:
    """The orders among event rows: device, at, transaction_id, revenue, order_date.

    Device and time are those of the order's earliest purchase row.
    """
    time = F.col("max_event_timestamp_micros")
    device = F.col("app_instance_id")
    first = F.min(F.struct(time.alias("at"), device.isNull().alias("no_device"), device.alias("device")))
    return (
        _purchases(rows)
        .groupBy("transaction_id")
        .agg(
            first.alias("first"),
            F.coalesce(F.round(F.max("amount"), 0), F.lit(0)).cast("decimal(25,0)").alias("revenue"),
            F.min("event_date").alias("order_date"),
        )
        .filter("transaction_id is not null")
        .select("first.device", "first.at", "transaction_id", "revenue", "order_date")
    )


def reconcile_orders(events: DataFrame, window: ReportWindow, revenue_scale: int = 2) -> DataFrame:
    """Each order's true amount beside the revenue that the report shows for it, and
    why they differ.

    status is the first that holds: `purchase_only` (never logged under the name that
    revenue is read from), `guest` (no account), `no_amount`, `multiplied` (on several
    rows of the fact), `amount_differs`, `matched`.  An amount that is not a number
    fails the job, also on a row without a transaction id.
    """
    counted = F.col("event_name") == ORDER_EVENT
    orders = (
        _purchases(window_events(events, window))
        .groupBy("transaction_id")
        .agg(
            # Rows without an id are dropped by this column, after their amounts were read.
            F.max("transaction_id").alias("id"),
            F.min("event_date").alias("order_date"),
            F.max("amount").alias("amount"),
            F.max(counted).alias("named"),
            F.max(counted & F.col("user_id").isNotNull()).alias("has_account"),
            F.max(counted & F.col("value").isNotNull()).alias("has_amount"),
        )
    )
    shown = (
        EventFact(events, window)
        .cube.filter("order_id is not null")
        .groupBy(F.col("order_id").alias("transaction_id"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("weight").alias("fact_rows"))
    )
    reported = F.coalesce("revenue", F.lit(0)).cast("decimal(25,0)")
    status = (
        F.when(~F.col("named"), "purchase_only")
        .when(~F.col("has_account"), "guest")
        .when(~F.col("has_amount"), "no_amount")
        .when(F.col("fact_rows") > 1, "multiplied")
        .when(~reported.eqNullSafe(F.round("amount", 0)), "amount_differs")
        .otherwise("matched")
    )
    return orders.join(shown, "transaction_id", "left").filter("id is not null").select(
        F.col("id").alias("transaction_id"),
        "order_date",
        F.round("amount", revenue_scale).cast("decimal(17,2)").alias("order_amount"),
        reported.alias("reported_revenue"),
        status.alias("status"),
    )


def credit_channels(events: DataFrame, window: ReportWindow, days: int = 30) -> DataFrame:
    """Orders and revenue by the channels of the campaign touches that the ordering
    device had in the `days` before, in whichever visit.

    The last touch takes the order; every channel touched counts it.  Orders without
    a touch or a device are Direct.  A device's history is cut into periods of `days`
    and each touch goes to its own and the next one, so that every order finds its
    touches within one period and a busy device spreads over many tasks.
    """
    span = days * DAY_MICROS
    time = F.col("max_event_timestamp_micros")
    orders = placed_orders(window_events(events, window)).drop("order_date")
    period = F.floor(F.col("at") / F.lit(span))
    touches = (
        events.filter(F.col("cid").isNotNull() & F.col("app_instance_id").isNotNull())
        .select(F.col("app_instance_id").alias("device"), time.alias("at"), "cid")
        .distinct()
        .select("*", channel_of({"utm_source": F.lit(None), "utm_medium": F.lit(None)}).alias("channel"))
        .withColumn("period", F.explode(F.array(period, period + 1)))
    )
    labels = sorted({rule.label for rule in CHANNEL_RULES})
    until = Window.partitionBy("device", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(label: str) -> Column:
        return F.max(F.when(F.col("channel") == label, F.col("at"))).over(until)

    # The smallest of these is the latest touch, and of several at once that with the smallest cid.
    last = F.min(F.when(F.col("channel").isNotNull(), F.struct(-F.col("at"), "cid", "channel"))).over(until)
    known = orders.filter("device is not null").withColumn("period", period)
    credited = (
        known.unionByName(touches, allowMissingColumns=True)
        .select(
            "transaction_id",
            "revenue",
            "at",
            last.alias("last"),
            F.array(*[F.struct(F.lit(x).alias("channel"), latest(x).alias("at")) for x in labels]).alias("touched"),
        )
        .filter("transaction_id is not null")
        .select(
            "revenue",
            F.col("last.channel").alias("last"),
            F.filter("touched", lambda x: x["at"] >= F.col("at") - span)["channel"].alias("touched"),
            (-F.col("last.col1") >= F.col("at") - span).alias("recent"),
        )
        .select("revenue", F.when(F.col("recent"), F.col("last")).alias("last"), "touched")
    )
    nobody = orders.filter("device is null").select("revenue", F.lit(None).cast("string").alias("last"), F.array().cast("array<string>").alias("touched"))
    direct = F.lit(DEFAULT_CHANNEL)
    return (
        credited.unionByName(nobody)
        .select(
            "revenue",
            F.coalesce("last", direct).alias("last"),
            F.explode(F.when(F.size("touched") > 0, F.col("touched")).otherwise(F.array(direct))).alias("channel_group3"),
        )
        .groupBy("channel_group3")
        .agg(
            F.count_if(F.col("last") == F.col("channel_group3")).alias("last_touch_orders"),
            F.coalesce(F.sum(F.when(F.col("last") == F.col("channel_group3"), F.col("revenue"))), F.lit(0))
            .cast("decimal(25,0)")
            .alias("last_touch_revenue"),
            F.count(F.lit(1)).alias("touched_orders"),
        )
    )
