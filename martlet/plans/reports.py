"""Daily reports over the event fact: division rollup, Total rows, channel rows
and the traffic mart that stacks them.

All counts are exact distinct counts, taken from the entity cube of
:class:`martlet.plans.fact.EventFact` with grouping sets, so division and ALL
rows (and channel and Total rows) come from one pass over the cube.  The ALL
rows are recomputed from the facts, never added up from division rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.config import DEFAULT_WINDOW, MartOptions, ReportWindow
from martlet.operators.periods import DEFAULT_DURATION_DIVISOR, SECONDS_DIVISOR, month_key, week_key
from martlet.plans.fact import GRAIN, EventFact
from martlet.schema import REPORT_COLUMNS

ALL_DIVISIONS = "ALL"
TOTAL_CHANNEL = "Total"
REVENUE_TYPE = "decimal(25,0)"

# Session metrics: report column <- cube flag.
SESSION_METRICS = (
    ("shopper_visit", "shopper"),
    ("bounce", "bounce"),
    ("pdp_visit", "pdp"),
    ("add_to_cart_visit", "atc"),
    ("cart_page_visit", "cart"),
    ("checkout_page_visit", "checkout"),
    ("order_visit", "order"),
)
# Device metrics: report column <- cube flag.
DEVICE_METRICS = (
    ("app_install", "install"),
    ("app_uninstall", "uninstall"),
    ("adobe_app_total_unique_visitor", "shopper"),
    ("adobe_app_active_user", "active"),
    ("adobe_app_new_active_user", "new_active"),
    ("adobe_app_login_unique_visitor", "login_shopper"),
    ("adobe_app_ordered_unique_visitor", "order"),
    ("adobe_app_login_ordered_visitor", "login_order"),
    ("adobe_app_new_ordered_visitor", "new_buyer"),
    ("adobe_app_exist_ordered_visitor", "returning_buyer"),
)
# Metrics shown only on Total rows with product division ALL.
ALL_ONLY = (
    "app_install",
    "adobe_app_active_user",
    "adobe_app_monthly_active_user",
    "adobe_app_weekly_active_user",
    "adobe_app_new_active_user",
    "adobe_app_new_ordered_visitor",
    "adobe_app_exist_ordered_visitor",
)
ROLLUP_COLUMNS = (
    "event_date_local",
    "country_cd",
    "biz_type",
    "platform",
    "product_division",
    "app_install",
    "app_uninstall",
    "shopper_visit",
    "bounce",
    "pdp_visit",
    "add_to_cart_visit",
    "cart_page_visit",
    "checkout_page_visit",
    "order_visit",
    "orders",
    "revenue",
    "adobe_app_total_unique_visitor",
    "adobe_app_active_user",
    "adobe_app_new_active_user",
    "adobe_app_login_unique_visitor",
    "adobe_app_ordered_unique_visitor",
    "adobe_app_login_ordered_visitor",
    "adobe_app_new_ordered_visitor",
    "adobe_app_exist_ordered_visitor",
)
CELL = GRAIN + ("product_division", "channel_group3")
REPORT_ORDER = ("event_date_local", "biz_type", "platform", "product_division", "channel_group3")


def _count(flag: str, entity: str) -> Column:
    return F.count(F.when(F.col(flag) & F.col(entity).isNotNull(), F.lit(1)))


def _labelled(df: DataFrame) -> DataFrame:
    """Grouped-away division and channel become ALL and Total."""
    return df.withColumn("product_division", F.coalesce("product_division", F.lit(ALL_DIVISIONS))).withColumn(
        "channel_group3", F.coalesce("channel_group3", F.lit(TOTAL_CHANNEL))
    )


def _join_cells(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of two report-cell tables on their labels; NULL labels (a NULL
    platform) are a cell of their own and must match."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _half_even(mean: Column) -> Column:
    return F.bround(mean, 0).cast("bigint")


class TrafficReport:
    """All reports of one window, sharing one fact and entity cube.

    Given a list of windows, the daily reports hold the rows of each, told apart by
    a first column `window_id`.
    """

    def __init__(
        self,
        events: DataFrame,
        window: ReportWindow | Sequence[ReportWindow] = DEFAULT_WINDOW,
        options: MartOptions | None = None,
        purchase_days: DataFrame | None = None,
        with_history: bool = True,
        daily: bool = False,
    ) -> None:
        self.fact = EventFact(events, window, options, purchase_days, with_history, daily)
        self.options = self.fact.options
        self.labels = [] if isinstance(window, ReportWindow) else ["window_id"]

    def dates(self) -> set[str]:
        """The dates that the daily reports have rows for."""
        return {r.event_date for r in self.fact.cube.select("event_date").distinct().collect()}

    # ------------------------------------------------------------- cells
    @cached_property
    def session_cells(self) -> DataFrame:
        """Session counts and summed revenue per (grain, division|ALL, channel|Total)."""
        g = list(GRAIN)
        sets = [
            g + ["product_division", "channel_group3", "session"],
            g + ["channel_group3", "session"],
            g + ["product_division", "session"],
            g + ["session"],
        ]
        per_session = self.fact.cube.groupingSets(sets, *g, "product_division", "channel_group3", "session").agg(
            *[F.max(flag).alias(flag) for _, flag in SESSION_METRICS],
            F.sum("revenue").alias("revenue"),
        )
        cells = per_session.groupBy(*CELL).agg(
            *[_count(flag, "session").alias(name) for name, flag in SESSION_METRICS],
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        )
        return _labelled(cells)

    @cached_property
    def device_cells(self) -> DataFrame:
        """Device counts per (grain, division|ALL)."""
        g = list(GRAIN)
        per_device = self.fact.cube.groupingSets(
            [g + ["product_division", "device"], g + ["device"]], *g, "product_division", "device"
        ).agg(*[F.max(flag).alias(flag) for _, flag in DEVICE_METRICS])
        if self.options.exclusive_buyers:
            # Decided for the device as a whole: its orders in a cell can differ.
            per_device = per_device.withColumn("new_buyer", F.col("order") & ~F.col("returning_buyer"))
        cells = per_device.groupBy(*g, "product_division").agg(
            *[_count(flag, "device").alias(name) for name, flag in DEVICE_METRICS]
        )
        return cells.withColumn("product_division", F.coalesce("product_division", F.lit(ALL_DIVISIONS)))

    @cached_property
    def order_cells(self) -> DataFrame:
        """Distinct orders and once-per-order revenue per (grain, division|ALL, channel|Total)."""
        g = list(GRAIN)
        sets = [
            g + ["product_division", "channel_group3", "order_id"],
            g + ["channel_group3", "order_id"],
            g + ["product_division", "order_id"],
            g + ["order_id"],
        ]
        per_order = self.fact.order_cells.groupingSets(sets, *g, "product_division", "channel_group3", "order_id").agg(
            F.max("is_purchase").alias("is_purchase"), F.max("order_revenue").alias("order_revenue")
        )
        cells = per_order.groupBy(*CELL).agg(
            _count("is_purchase", "order_id").alias("orders"),
            F.coalesce(F.sum("order_revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("order_revenue"),
        )
        return _labelled(cells)

    @cached_property
    def cells(self) -> DataFrame:
        """Every report cell with session counts, orders and revenue."""
        s, o = self.session_cells, self.order_cells
        joined = _join_cells(s, o, list(CELL))
        once = self.options.dedup_revenue or self.options.guest_orders
        revenue = F.coalesce("order_revenue", F.lit(0)) if once else F.col("revenue")
        return joined.select(
            *CELL,
            *[name for name, _ in SESSION_METRICS],
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            revenue.cast(REVENUE_TYPE).alias("revenue"),
        )

    # ------------------------------------------------- active users, time
    def _active_by(self, key: Column, name: str) -> DataFrame:
        per_device = self.fact.cube.groupBy("window_id", "platform", "biz_type", key.alias("period"), "device").agg(
            F.max("active").alias("active")
        )
        return per_device.groupBy("window_id", "platform", "biz_type", "period").agg(_count("active", "device").alias(name))

    @cached_property
    def monthly_active(self) -> DataFrame:
        """Distinct engaged devices per platform, business type and month key (window days only)."""
        return self._active_by(month_key(F.to_date("event_date", "yyyy-MM-dd")), "adobe_app_monthly_active_user")

    @cached_property
    def weekly_active(self) -> DataFrame:
        """The same per week key (calendar year with ISO week, or ISO week-year)."""
        key = week_key(F.to_date("event_date", "yyyy-MM-dd"), self.options.iso_week_year)
        return self._active_by(key, "adobe_app_weekly_active_user")

    @cached_property
    def time_spent(self) -> DataFrame:
        """Mean session duration per (grain, division|ALL).

        Default: the longest measured event duration of each timed session,
        averaged over fact rows (joined copies included) in tenths of a second;
        NULL-platform groups are left out.  With `session_seconds`: seconds, one
        vote per session, NULL platform kept as a group.
        """
        g = list(GRAIN)
        cube = self.fact.cube.filter(F.col("timed") & F.col("session").isNotNull())
        if not self.options.session_seconds:
            cube = cube.filter(F.col("platform").isNotNull())
        longest = cube.groupBy(*g, "session").agg(F.max("duration_micros").alias("session_micros"))
        weight = F.lit(1) if self.options.session_seconds else F.sum("weight")
        per_session = _join_cells(
            cube.groupBy(*g, "product_division", "session").agg(weight.alias("weight")), longest, [*g, "session"]
        )
        if self.options.session_seconds:
            # One vote for each session, also in the total over its divisions.
            per_session = per_session.groupingSets(
                [[*g, "product_division", "session"], [*g, "session"]], *g, "product_division", "session"
            ).agg(F.max("session_micros").alias("session_micros"), F.lit(1).alias("weight"))
            cells = per_session.groupBy(*g, "product_division")
        else:
            cells = per_session.groupingSets([[*g, "product_division"], g], *g, "product_division")
        # Exact sums, so that the mean does not depend on the order of addition.
        counted = F.col("session_micros").isNotNull()
        total = F.sum(F.col("weight").cast("decimal(18,0)") * F.col("session_micros").cast("decimal(18,0)"))
        divisor = SECONDS_DIVISOR if self.options.session_seconds else DEFAULT_DURATION_DIVISOR
        out = cells.agg(total.alias("num"), F.sum(F.when(counted, F.col("weight"))).alias("den")).select(
            *g,
            "product_division",
            _half_even(F.col("num").cast("double") / F.col("den") / F.lit(float(divisor))).alias("time_spent"),
        )
        return out.withColumn("product_division", F.coalesce("product_division", F.lit(ALL_DIVISIONS)))

    # ----------------------------------------------------------- reports
    def _finish(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("event_date", "event_date_local").withColumn(
            "country_cd", F.lit(self.options.country)
        )

    @property
    def daily_division_rollup(self) -> DataFrame:
        """All daily metrics per date, business type, platform and division, plus ALL."""
        return self._rollup.select(*self.labels, *ROLLUP_COLUMNS)

    @cached_property
    def _rollup(self) -> DataFrame:
        totals = self.cells.filter(F.col("channel_group3") == TOTAL_CHANNEL).drop("channel_group3")
        joined = _join_cells(totals, self.device_cells, list(GRAIN) + ["product_division"])
        return self._finish(joined)

    @cached_property
    def total_report(self) -> DataFrame:
        """Total-channel rows with monthly, weekly and time-spent figures joined on."""
        r = self._rollup
        day = F.to_date("event_date_local", "yyyy-MM-dd")
        r = r.withColumn("_mkey", month_key(day)).withColumn("_wkey", week_key(day, self.options.iso_week_year))
        mau = self.monthly_active.withColumnRenamed("period", "_mkey")
        wau = self.weekly_active.withColumnRenamed("period", "_wkey")
        ts = self.time_spent.withColumnRenamed("event_date", "event_date_local")
        r = (
            r.join(mau, ["window_id", "platform", "biz_type", "_mkey"], "left")
            .join(wau, ["window_id", "platform", "biz_type", "_wkey"], "left")
            .join(ts, ["window_id", "event_date_local", "biz_type", "platform", "product_division"], "left")
        )
        is_all = F.col("product_division") == ALL_DIVISIONS
        cols = [F.col(c) for c in self.labels]
        for c in REPORT_COLUMNS:
            if c in ("channel_group1", "channel_group2"):
                cols.append(F.lit("").alias(c))
            elif c == "channel_group3":
                cols.append(F.lit(TOTAL_CHANNEL).alias(c))
            elif c in ("dot_com_visit", "entry"):
                cols.append(F.col("shopper_visit").alias(c))
            elif c in ALL_ONLY:
                cols.append(F.when(is_all, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c))
            elif c == "revenue":
                cols.append(F.col(c).cast(REVENUE_TYPE).alias(c))
            else:
                cols.append(F.col(c).cast("bigint").alias(c) if c not in REPORT_COLUMNS[:8] else F.col(c))
        return r.select(*cols)

    @cached_property
    def channel_report(self) -> DataFrame:
        """Per-channel rows: session funnel, orders and revenue per channel and division, plus ALL."""
        c = self._finish(self.cells.filter(F.col("channel_group3") != TOTAL_CHANNEL))
        shown = {name for name, _ in SESSION_METRICS} | {"orders", "revenue"}
        cols = [F.col(c) for c in self.labels]
        for col in REPORT_COLUMNS:
            if col in ("channel_group1", "channel_group2"):
                cols.append(F.lit("").alias(col))
            elif col in REPORT_COLUMNS[:8]:
                cols.append(F.col(col))
            elif col in ("dot_com_visit", "entry"):
                cols.append(F.col("shopper_visit").alias(col))
            elif col == "revenue":
                cols.append(F.col(col).cast(REVENUE_TYPE).alias(col))
            elif col in shown:
                cols.append(F.col(col).cast("bigint").alias(col))
            else:
                cols.append(F.lit(0).cast("bigint").alias(col))
        return c.select(*cols)

    @cached_property
    def traffic_mart(self) -> DataFrame:
        """Total rows and channel rows stacked, ordered by date, business type,
        platform, division and channel, NULLs last."""
        return self.total_report.unionByName(self.channel_report).orderBy(
            *[F.col(c).asc_nulls_last() for c in (*self.labels, *REPORT_ORDER)]
        )
