"""The mart's stages, one DataFrame each, for inspection and debugging.

:class:`MartStages` exposes every intermediate result of one window under the
stage's name.  Each property is lazy and computes only its own ancestors.  These
are the literal stages: the item join produces one row per item and the last
two joins produce one row per cart row and purchase-history day, exactly as the
report's definitions describe them.  The report itself is computed by
:class:`martlet.plans.reports.TrafficReport`, which reaches the same numbers
without materialising those copies; use the stages to look at rows, not to
feed large reports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.config import DEFAULT_WINDOW, MartOptions, ReportWindow
from martlet.operators.attribution import attribute_session_channel, first_touch, session_channels, utm_fallback_channels
from martlet.operators.cleaning import drop_noise_events, normalize_events
from martlet.operators.commerce import (
    attach_purchase_history,
    attach_revenue,
    attribute_cart_division,
    first_add_to_cart,
    purchase_history,
    purchase_multiplicity,
    transaction_revenue,
)
from martlet.operators.items import attach_item_divisions, classify_division, explode_event_items, item_divisions
from martlet.operators.periods import calendar_keys, event_duration, flag_first_open_session
from martlet.operators.segments import (
    classify_biz_type,
    flag_login,
    logged_in_devices,
    logged_in_sessions,
    propagate_device_login,
    propagate_session_login,
    resolve_session_biz_type,
    session_segments,
)
from martlet.sources.events import lookback_events, window_events

IDENTITY = ("max_event_timestamp_micros", "event_name", "app_instance_id", "unique_session_id")
ENRICHED_COLUMNS = (
    "country_cd",
    "max_event_timestamp_micros",
    "min_event_timestamp_micros",
    "platform",
    "event_name",
    "webview_event_name",
    "event_date",
    "app_instance_id",
    "unique_session_id",
    "app_open_user_engagement",
    "login_status",
    "channel_group3",
    "product_division",
    "biz_type",
    "revenue",
    "transaction_id",
    "max_session_start_time",
    "max_session_end_time",
)
FACT_COLUMNS = (
    "country_cd",
    "event_date",
    "max_event_timestamp_micros",
    "platform",
    "event_name",
    "webview_event_name",
    "app_instance_id",
    "unique_session_id",
    "app_open_user_engagement",
    "transaction_id",
    "login_status",
    "channel_group3",
    "biz_type",
    "product_division",
    "revenue",
    "atc_time",
    "history_date",
)


class MartStages:
    """Every stage of the mart for one window, by name."""

    NAMES = (
        "window_rows",
        "kept_rows",
        "normalized",
        "items",
        "divisions",
        "item_rows",
        "touches",
        "channels",
        "orders",
        "enriched",
        "dedup",
        "carts",
        "history",
        "cart_attributed",
        "fact",
    )

    def __init__(self, events: DataFrame, window: ReportWindow = DEFAULT_WINDOW, options: MartOptions | None = None):
        self.events = events
        self.window = window
        self.options = options or MartOptions()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def store(self, name: str, path: str) -> None:
        """Write a stage; those computed later read the written table."""
        stage = self[name]
        stage.write.mode("overwrite").parquet(path)
        setattr(self, name, stage.sparkSession.read.schema(stage.schema).parquet(path))

    # ------------------------------------------------------------ inputs
    @cached_property
    def window_rows(self) -> DataFrame:
        return window_events(self.events, self.window)

    @cached_property
    def kept_rows(self) -> DataFrame:
        return drop_noise_events(self.window_rows)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize_events(self.kept_rows, self.options.country)

    # ------------------------------------------------------------- items
    @cached_property
    def items(self) -> DataFrame:
        return explode_event_items(self.window_rows, own_list=self.options.own_item_list)

    @cached_property
    def divisions(self) -> DataFrame:
        return classify_division(self.items)

    @cached_property
    def item_rows(self) -> DataFrame:
        """Normalized rows with one row per matching item and its division."""
        return attach_item_divisions(self.normalized, item_divisions(self.items, per_item=True))

    # ------------------------------------------------------- attribution
    @cached_property
    def touches(self) -> DataFrame:
        return first_touch(self.window_rows)

    @cached_property
    def channels(self) -> DataFrame:
        if self.options.utm_fallback:
            return utm_fallback_channels(self.window_rows)
        return session_channels(self.window_rows)

    @cached_property
    def orders(self) -> DataFrame:
        return transaction_revenue(self.window_rows)

    # --------------------------------------------------------- enriched
    @cached_property
    def enriched(self) -> DataFrame:
        """One row per kept event and matching item with every per-event attribute."""
        rows = classify_biz_type(flag_login(self.normalized))
        rows = attribute_session_channel(rows, self.channels)
        rows = attach_revenue(rows, self.orders)
        rows = attach_item_divisions(rows, item_divisions(self.items, per_item=True))
        return rows.select(*ENRICHED_COLUMNS)

    @cached_property
    def _dedup_wide(self) -> DataFrame:
        e = self.enriched
        rows = propagate_device_login(e, logged_in_devices(e))
        rows = resolve_session_biz_type(rows, session_segments(e))
        cols = [c if c != "biz_type" else F.col("biz_type_pass1").alias("biz_type") for c in ENRICHED_COLUMNS]
        return rows.select(*cols, F.col("biz_type").alias("biz_type_pass2")).distinct()

    @cached_property
    def dedup(self) -> DataFrame:
        """Distinct enriched rows after device login and first-pass session business type."""
        return self._dedup_wide.select(*ENRICHED_COLUMNS)

    @cached_property
    def carts(self) -> DataFrame:
        if self.options.resolved_cart_segment:
            return first_add_to_cart(self._dedup_wide, biz_col="biz_type_pass2")
        return first_add_to_cart(self.dedup)

    @cached_property
    def history(self) -> DataFrame:
        return purchase_history(lookback_events(self.events, self.window, self.options.lookback_years))

    @cached_property
    def cart_attributed(self) -> DataFrame:
        """Dedup rows with second-pass business type joined to their session's carts."""
        rows = self._dedup_wide.drop("biz_type").withColumnRenamed("biz_type_pass2", "biz_type")
        return attribute_cart_division(rows, self.carts)

    @cached_property
    def fact(self) -> DataFrame:
        """Cart-attributed rows with session login, joined to every purchase day."""
        rows = propagate_session_login(self.cart_attributed, logged_in_sessions(self.dedup))
        return attach_purchase_history(rows, self.history).select(*FACT_COLUMNS)

    # ----------------------------------------------------- per-row views
    def flag_login_rows(self) -> DataFrame:
        return flag_login(self.normalized).select(*IDENTITY, "login_status")

    def biz_type_rows(self) -> DataFrame:
        return classify_biz_type(self.normalized).select(*IDENTITY, "biz_type")

    def device_login_rows(self) -> DataFrame:
        flagged = flag_login(self.normalized)
        return propagate_device_login(flagged, logged_in_devices(flagged)).select(*IDENTITY, "login_status")

    def session_login_rows(self) -> DataFrame:
        return propagate_session_login(self.dedup, logged_in_sessions(self.dedup)).select(*IDENTITY, "login_status")

    def session_biz_type_rows(self) -> DataFrame:
        rows = classify_biz_type(self.normalized)
        return resolve_session_biz_type(rows, session_segments(rows)).select(*IDENTITY, "biz_type_pass1", "biz_type")

    def purchase_count_rows(self) -> DataFrame:
        return purchase_multiplicity(self.dedup).select(*IDENTITY, "purchase_count")

    def duration_rows(self) -> DataFrame:
        return event_duration(self.dedup).select(*IDENTITY, "timespenttotal")

    def calendar(self) -> DataFrame:
        return calendar_keys(self.window_rows, self.options.iso_week_year)

    def first_open_sessions(self) -> DataFrame:
        return flag_first_open_session(self.dedup)
