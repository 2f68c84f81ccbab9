"""What marketing channels bring in: the worth of the users they win, and the
orders that would be lost without them.

Repeated rows change nothing in either report.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import INSTALL_EVENTS, ReportWindow
from martlet.functions.rules import DEFAULT_CHANNEL, channel_of
from martlet.operators.attribution import classify_channel, first_touch
from martlet.plans.orders import placed_orders
from martlet.sources.events import event_day, window_events

HOUR_MICROS = 3600 * 10**6
#: Steps of a path that are no channels.
START, ORDER, LOST = "(start)", "(order)", "(lost)"


def install_cohort_value(events: DataFrame, days: int = 30) -> DataFrame:
    """Buyers, orders and revenue of new devices from the install day to `days` after
    it, by install month and the channel of the visit that installed the app.

    Orders are added up for each device and day before they meet the installs, so a
    device with very many orders brings one row a day to the join.
    """
    day, session = event_day("event_date"), F.col("max_session_id")
    rows = events.filter(day.isNotNull())
    install = F.struct(
        day.alias("day"), "max_event_timestamp_micros", session.isNull().alias("no_session"), session.alias("session")
    )
    installs = (
        rows.filter(F.col("app_instance_id").isNotNull() & F.lower("event_name").isin(*INSTALL_EVENTS))
        .groupBy(F.col("app_instance_id").alias("device"))
        .agg(F.min(install).alias("install"))
        .select("device", F.col("install.day").alias("installed"), "install.session")
    )
    bought = (
        placed_orders(rows)
        .filter("device is not null")
        .groupBy(F.col("device").alias("buyer"), event_day("order_date").alias("bought"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    in_time = F.col("bought").between(F.col("installed"), F.date_add("installed", days))
    devices = (
        installs.join(bought, (F.col("device") == F.col("buyer")) & in_time, "left")
        .groupBy("device", "installed", "session")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    channels = classify_channel(first_touch(rows.filter(session.isNotNull())))
    return (
        devices.join(channels, F.col("session") == F.col("max_session_id"), "left")
        .groupBy(
            F.date_format("installed", "yyyy-MM").alias("install_month"),
            F.coalesce("channel_group3", F.lit(DEFAULT_CHANNEL)).alias("channel_group3"),
        )
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.count("orders").alias("buyers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(25,0)").alias("revenue"),
        )
    )


def _steps(events: DataFrame, window: ReportWindow) -> DataFrame:
    """How often each step of a device follows another: before, step, n.

    Steps are channels touched and orders.  `before` is START for a device's first
    step, and LOST follows a last touch.  A device's steps are put in order hour by
    hour; only the first and last ones of its hours then meet in one place, so that
    a device with a large share of all rows spreads over many tasks.
    """
    rows = window_events(events, window)
    at = F.col("max_event_timestamp_micros")
    touches = (
        rows.select(F.col("app_instance_id").alias("device"), at.alias("at"), "cid")
        .dropna()
        .distinct()
        .withColumn("step", channel_of({"utm_source": F.lit(None), "utm_medium": F.lit(None)}))
    )
    orders = placed_orders(rows).select("device", "at", F.lit(None).cast("string").alias("cid"), F.lit(ORDER).alias("step"))
    known = touches.unionByName(orders.filter("device is not null")).withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))

    in_order = ("at", F.col("cid").asc_nulls_last())
    hourly = Window.partitionBy("device", "hour").orderBy(*in_order)
    # The place within the hour keeps orders of the same moment apart.
    placed = known.select(
        "device",
        "hour",
        "step",
        F.row_number().over(hourly).alias("place"),
        F.lag("step").over(hourly).alias("before"),
        F.lead("step").over(hourly).alias("after"),
    )
    within = placed.filter("before is not null").select("before", "step")
    whole = Window.partitionBy("device").orderBy("hour", "place")
    between = (
        placed.filter("before is null or after is null")
        .select(
            "step",
            F.col("before").isNull().alias("opens_hour"),
            F.lag("step", 1, START).over(whole).alias("earlier"),
            F.lead("step").over(whole).isNull().alias("ends"),
        )
        .select(
            F.explode(
                F.array(
                    F.when(F.col("opens_hour"), F.struct(F.col("earlier").alias("before"), "step")),
                    F.when(
                        F.col("ends") & (F.col("step") != ORDER),
                        F.struct(F.col("step").alias("before"), F.lit(LOST).alias("step")),
                    ),
                )
            ).alias("pair")
        )
        .filter("pair is not null")
        .select("pair.*")
    )
    unknown = orders.filter("device is null").select(F.lit(START).alias("before"), "step")
    return within.union(between).union(unknown).groupBy("before", "step").agg(F.count(F.lit(1)).alias("n"))


def _removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Removal effect of each channel, from how often each step follows another."""
    moves: dict[tuple[str, str], int] = {}
    for before, step, n in steps[["before", "step", "n"]].itertuples(index=False):
        # An order ends a path, so that the next step starts one.
        path = [START if before == ORDER else before, step]
        if path == [START, ORDER]:
            path.insert(1, DEFAULT_CHANNEL)
        for move in zip(path, path[1:]):
            moves[move] = moves.get(move, 0) + n
    states = [START, *sorted({a for a, _ in moves} - {START})]
    counts = np.array([[moves.get((a, b), 0) for b in states] for a in states], float)
    ordered = np.array([moves.get((a, ORDER), 0) for a in states], float)
    lost = np.array([moves.get((a, LOST), 0) for a in states], float)
    np.fill_diagonal(counts, 0)  # staying in a channel does not change where a path ends
    balance = np.diag(counts.sum(axis=1) + ordered + lost) - counts

    def chance(removed: int | None = None) -> float:
        """That a path from the start ends in an order."""
        left, right = balance.copy(), ordered.copy()
        if removed is not None:
            left[removed], right[removed] = np.eye(len(states))[removed], 0
        return np.linalg.solve(left, right)[0]

    total = ordered.sum()
    effects = np.array([1 - chance(i) / chance() if total else 0.0 for i in range(1, len(states))])
    return pd.DataFrame(
        {
            "channel_group3": states[1:],
            "removal_effect": effects,
            "credited_orders": total * effects / effects.sum() if total else effects,
        }
    )


def channel_removal_effect(events: DataFrame, window: ReportWindow) -> DataFrame:
    """Share of the window's orders that would be lost without each channel, and all
    orders divided in proportion to it.

    The channels that a device touches up to an order, or after its last one, are a
    path.  A random walk moves on as often as the paths do; removing a channel ends
    it there without an order.  Orders without a touch or a device are Direct.  Spark
    counts the moves; the walk is solved on one row for each pair of channels.
    """
    steps = _steps(events, window).withColumn("walk", F.lit(0))
    return steps.groupBy("walk").applyInPandas(
        _removal_effects, "channel_group3 string, removal_effect double, credited_orders double"
    )
