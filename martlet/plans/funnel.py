"""Visit funnel per first-touch channel, and approximate active-device counts.

The funnel needs one session attribute (its channel) and four per-visit flags.
It is computed as: flags per (date, session) in one aggregation of the kept
rows, channel per session from the first-touch aggregate, a join of the two
aggregates (both far smaller than the rows), and counts per (date, channel).
The approximate variants build HLL sketches (`hll_sketch_agg`, 2^14 buckets):
fixed-size, mergeable summaries whose estimates are exact in practice for small
groups (the sketch keeps individual hashes until it fills) and within about
0.8 % relative standard error for large ones, inside the 5 % the dashboards
accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import (
    ACTIVE_EVENT,
    ADD_TO_CART_EVENTS,
    CART_PAGE_EVENT,
    CHECKOUT_EVENTS,
    DEFAULT_WINDOW,
    PDP_EVENTS,
    PDP_WEBVIEW,
    PURCHASE_EVENTS,
    ReportWindow,
)
from martlet.functions.rule_tables import audit_rules, classify_by_table, rule_table
from martlet.functions.rules import CHANNEL_RULES, DEFAULT_CHANNEL, Rule, compile_rules
from martlet.operators.attribution import classify_channel, first_touch, utm_fallback_channels
from martlet.operators.cleaning import drop_noise_events
from martlet.operators.periods import month_key, week_key
from martlet.sources.events import event_day, window_events

FUNNEL_STEPS = ("shopper_visit", "pdp_visit", "add_to_cart_visit", "order_visit")
#: The whole way to an order, in the order in which a visit has to go it.
ORDERED_STEPS = (
    "shopper_visit", "pdp_visit", "add_to_cart_visit", "cart_page_visit", "checkout_page_visit", "order_visit",
)
SKETCH_LG_K = 14


def approx_distinct(col: Column) -> Column:
    """Sketch-based estimate of the number of distinct non-NULL values."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)), F.lit(0)).cast("double")


def _step_tests() -> dict[str, Column]:
    """Whether a row shows each step; never NULL."""
    lname, lwv = F.lower("event_name"), F.lower("webview_event_name")
    tests = {
        "shopper_visit": F.col("app_open_user_engagement") == "1",
        "pdp_visit": lname.isin(*PDP_EVENTS) | (lwv == PDP_WEBVIEW),
        "add_to_cart_visit": lname.isin(*ADD_TO_CART_EVENTS),
        "cart_page_visit": lname == CART_PAGE_EVENT,
        "checkout_page_visit": lname.isin(*CHECKOUT_EVENTS),
        "order_visit": lname.isin(*PURCHASE_EVENTS),
    }
    return {name: F.coalesce(test, F.lit(False)) for name, test in tests.items()}


def visit_flags(rows: DataFrame) -> DataFrame:
    """Per (event_date, session) of kept rows: which funnel steps the visit reached."""
    tests = _step_tests()
    return rows.groupBy("event_date", "max_session_id").agg(*[F.max(tests[n]).alias(n) for n in FUNNEL_STEPS])


def ordered_visit_steps(rows: DataFrame, minutes: int = 30) -> DataFrame:
    """Per (event_date, session) of kept rows: which steps the visit reached in order.

    A step counts where a row shows it at most `minutes` after (or at the same time
    as) a row at which the step before was reached.  Only the latest such row matters,
    so each step is a running maximum over the visit's rows by time, all steps share
    one sort, and no visit is held in memory as a whole.

    Rows without a step, and those without a session, keep their visit in the result;
    they are merged to one row each before the shuffle.
    """
    visit = ["event_date", "max_session_id"]
    tests = _step_tests()
    shown = F.col("max_session_id").isNotNull() & F.greatest(*[tests[n] for n in ORDERED_STEPS])
    steps = rows.groupBy(*visit, F.when(shown, F.col("max_event_timestamp_micros")).alias("at")).agg(
        *[F.max(shown & tests[n]).alias(n) for n in ORDERED_STEPS]
    )
    so_far = Window.partitionBy(*visit).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col(ORDERED_STEPS[0])
    for before, step in zip(ORDERED_STEPS, ORDERED_STEPS[1:]):
        steps = steps.withColumn(before, reached).withColumn("last", F.max(F.when(F.col(before), F.col("at"))).over(so_far))
        reached = F.col(step) & F.coalesce(F.col("at") - F.col("last") <= minutes * 60_000_000, F.lit(False))
    steps = steps.withColumn(ORDERED_STEPS[-1], reached)
    return steps.groupBy(*visit).agg(*[F.max(n).alias(n) for n in ORDERED_STEPS])


def _with_channel(flags: DataFrame, window_rows: DataFrame) -> DataFrame:
    ch = classify_channel(first_touch(window_rows)).filter(F.col("max_session_id").isNotNull())
    ch = ch.withColumnRenamed("max_session_id", "_c_session")
    joined = flags.join(ch, flags["max_session_id"] == ch["_c_session"], "left")
    return joined.withColumn("channel_group3", F.coalesce("channel_group3", F.lit(DEFAULT_CHANNEL))).drop("_c_session")


def funnel_from_rows(window_rows: DataFrame, approx: bool = False) -> DataFrame:
    """Funnel over the given window rows (notification rows included; dropped here)."""
    flagged = _with_channel(visit_flags(drop_noise_events(window_rows)), window_rows)

    def count(step: str) -> Column:
        session = F.when(F.col(step), F.col("max_session_id"))
        if approx:
            return approx_distinct(session).alias(step)
        return F.count(session).alias(step)

    return flagged.groupBy("event_date", "channel_group3").agg(*[count(s) for s in FUNNEL_STEPS])


def channel_daily_funnel(events: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Visits, product-view visits, add-to-cart visits and ordering visits per day and channel."""
    return funnel_from_rows(window_events(events, window))


def ordered_daily_funnel(events: DataFrame, window: ReportWindow, minutes: int = 30) -> DataFrame:
    """Visits by how far they went through the shopping funnel in order, per day and
    channel: no step has more visits than the one before it."""
    rows = window_events(events, window)
    visits = _with_channel(ordered_visit_steps(drop_noise_events(rows), minutes), rows)
    return visits.groupBy("event_date", "channel_group3").agg(*[F.count_if(n).alias(n) for n in ORDERED_STEPS])


def rule_audit(events: DataFrame, window: ReportWindow, rules: tuple[Rule, ...] | DataFrame = CHANNEL_RULES) -> DataFrame:
    """How many visits each channel rule matches and decides, and the earlier rule that
    takes most of the others.

    `rules` is an ordered list or a rule table (see :mod:`martlet.functions.rule_tables`).
    """
    touches = first_touch(window_events(events, window).filter(F.col("max_session_id").isNotNull()))
    table = rules if isinstance(rules, DataFrame) else rule_table(events.sparkSession, rules)
    return audit_rules(touches, table).withColumnsRenamed(
        {"label": "channel_group3", "matched": "matched_visits", "decided": "decided_visits"}
    )


def rule_impact(events: DataFrame, window: ReportWindow, revised: tuple[Rule, ...] | DataFrame | None = None) -> DataFrame:
    """Sessions, visits and ordering visits by their present channel and the one that
    revised rules would give.

    `revised` is an ordered list or a rule table, of which the first match wins; without
    it, sessions fall back to traffic-source rules as with `MartOptions.utm_fallback`.
    """
    rows = window_events(events, window).filter(F.col("max_session_id").isNotNull())
    touches = first_touch(rows)
    if revised is None:
        after = utm_fallback_channels(rows)
    elif isinstance(revised, DataFrame):
        after = classify_by_table(touches, revised, DEFAULT_CHANNEL, "channel_group3").select("max_session_id", "channel_group3")
    else:
        after = touches.select("max_session_id", compile_rules(revised, DEFAULT_CHANNEL).alias("channel_group3"))
    reached = visit_flags(drop_noise_events(rows)).groupBy("max_session_id").agg(
        F.max("shopper_visit").alias("shopper"), F.max("order_visit").alias("order")
    )
    return (
        rows.select("max_session_id")
        .distinct()
        .join(classify_channel(touches).withColumnRenamed("channel_group3", "before"), "max_session_id", "left")
        .join(after.withColumnRenamed("channel_group3", "after"), "max_session_id", "left")
        .join(reached, "max_session_id", "left")
        .groupBy(
            F.coalesce("before", F.lit(DEFAULT_CHANNEL)).alias("current_channel"),
            F.coalesce("after", F.lit(DEFAULT_CHANNEL)).alias("revised_channel"),
        )
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("shopper").alias("shopper_visit"),
            F.count_if("order").alias("order_visit"),
        )
    )


def approx_channel_funnel(events: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The funnel with each distinct count estimated by a sketch."""
    return funnel_from_rows(window_events(events, window), approx=True)


def approx_active_users(events: DataFrame) -> DataFrame:
    """Approximate daily, weekly (ISO week-year) and monthly active devices per platform.

    One pass: each engaged row is tagged with its three period keys and the
    sketches are built per (period, key, platform).
    """
    active = events.filter((F.lower("event_name") == ACTIVE_EVENT) & F.col("app_instance_id").isNotNull())
    day = event_day("event_date")
    periods = F.array(
        F.struct(F.lit("day").alias("period"), F.col("event_date").alias("period_key")),
        F.struct(F.lit("week").alias("period"), week_key(day, iso_week_year=True).alias("period_key")),
        F.struct(F.lit("month").alias("period"), month_key(day).alias("period_key")),
    )
    tagged = active.select("platform", "app_instance_id", F.explode(periods).alias("p"))
    return tagged.groupBy(F.col("p.period").alias("period"), F.col("p.period_key").alias("period_key"), "platform").agg(
        approx_distinct(F.col("app_instance_id")).alias("active_devices")
    )
