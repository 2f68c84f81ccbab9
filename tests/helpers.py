"""Builders for small event logs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martlet.schema import EVENT_COLUMNS, EVENT_SCHEMA

T0 = datetime(2024, 10, 2, 12, 0, 0)
EPOCH = datetime(1970, 1, 1)


def micros(ts: datetime) -> int:
    return int((ts - EPOCH) / timedelta(microseconds=1))


def event(name, i=0, day="2024-10-02", **kw) -> dict:
    """One event row with the scenario defaults: device d1, session s1, user u1,
    Android, b2c, engaged, timestamps i seconds after noon with min equal to max."""
    ts = datetime.fromisoformat(day) + timedelta(hours=12, seconds=i)
    row = dict.fromkeys(EVENT_COLUMNS)
    row.update(
        event_date=day,
        event_name=name,
        max_event_timestamp_micros=micros(ts),
        min_event_timestamp_micros=micros(ts),
        max_event_time_est=ts - timedelta(hours=5),
        max_event_time_pst=ts - timedelta(hours=8),
        app_instance_id="d1",
        user_id="u1",
        max_session_id="s1",
        platform="Android",
        app_open_user_engagement="1",
        currentmode="b2c",
    )
    row.update(kw)
    return row


def buy(item, txn, i=0, day="2024-10-02", value="1,000", **kw) -> dict:
    return event("ecommerce_purchase", i, day, line_items=item, transaction_id=txn, value=value, **kw)


def events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)


def normalize(rows) -> list[tuple]:
    """Rows as comparable tuples: decimals as ints, Row objects as tuples."""
    from decimal import Decimal

    out = []
    for r in rows:
        out.append(tuple(int(v) if isinstance(v, Decimal) else v for v in tuple(r)))
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))
