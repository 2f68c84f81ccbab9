"""Declared schemas of the event log, the late-event feed and the window table.

Inputs are always read with these schemas, never inferred: a file whose columns
or types differ fails the job before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()

# The 30 columns of one exported app event, in their stored order.
EVENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("event_date", _S),
    ("event_name", _S),
    ("webview_event_name", _S),
    ("max_event_timestamp_micros", _L),
    ("min_event_timestamp_micros", _L),
    ("max_event_time_est", _TS),
    ("max_event_time_pst", _TS),
    ("app_instance_id", _S),
    ("user_id", _S),
    ("max_session_id", _S),
    ("max_session_start_time", _TS),
    ("max_session_end_time", _TS),
    ("platform", _S),
    ("app_open_user_engagement", _S),
    ("cid", _S),
    ("utm_source", _S),
    ("utm_medium", _S),
    ("utm_campaign", _S),
    ("acct_type", _S),
    ("max_event_params", _S),
    ("currentmode", _S),
    ("store_id", _S),
    ("line_items", _S),
    ("item_id", _S),
    ("line_item_id", _S),
    ("sku", _S),
    ("product_family", _S),
    ("url", _S),
    ("transaction_id", _S),
    ("value", _S),
)
EVENT_COLUMNS: tuple[str, ...] = tuple(n for n, _ in EVENT_FIELDS)
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Late deliveries carry two load columns after the event columns.
LATE_FIELDS = EVENT_FIELDS + (("loaded_at", _TS), ("load_batch", _L))
LATE_COLUMNS: tuple[str, ...] = tuple(n for n, _ in LATE_FIELDS)
LATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LATE_FIELDS])

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_id", _L, True),
        T.StructField("extract_startdate", T.DateType(), True),
        T.StructField("extract_enddate", T.DateType(), True),
        T.StructField("label", _S, True),
    ]
)

# Columns of the report, in order.
REPORT_KEY = ("event_date_local", "country_cd", "biz_type", "platform", "product_division")
REPORT_LABELS = REPORT_KEY + ("channel_group1", "channel_group2", "channel_group3")
REPORT_MEASURES = (
    "app_install",
    "shopper_visit",
    "dot_com_visit",
    "entry",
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
    "adobe_app_monthly_active_user",
    "adobe_app_weekly_active_user",
    "adobe_app_new_active_user",
    "adobe_app_login_unique_visitor",
    "adobe_app_ordered_unique_visitor",
    "adobe_app_login_ordered_visitor",
    "adobe_app_new_ordered_visitor",
    "adobe_app_exist_ordered_visitor",
    "time_spent",
)
REPORT_COLUMNS = REPORT_LABELS + REPORT_MEASURES


class SchemaMismatch(ValueError):
    """Raised when stored data does not carry the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless every declared column is present with the declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))

#: Types of the report's columns.
REPORT_SCHEMA = ", ".join(
    f"{c} {'string' if c in REPORT_COLUMNS[:8] else 'decimal(25,0)' if c == 'revenue' else 'bigint'}"
    for c in REPORT_COLUMNS
)
