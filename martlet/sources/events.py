"""Readers for the event log, the late-event feed and the reporting windows.

`read_events` accepts either the raw Parquet export or the date-partitioned event
table written by :func:`martlet.sources.ingest.ingest_events`.  On the partitioned
table, window filters turn into partition pruning on `event_day`; on the raw
export they are pushed to the Parquet reader as a string range on `event_date`
(exact, because only `yyyy-MM-dd` strings count as dates).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.config import DEFAULT_WINDOW, ReportWindow
from martlet.schema import EVENT_COLUMNS, EVENT_SCHEMA, LATE_SCHEMA, WINDOW_SCHEMA, check_schema

#: Shorter ranges are tested as a list of their days, so that many of them stay one test.
_LISTED = 32
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def event_day(col: str | Column = "event_date") -> Column:
    """The stored `yyyy-MM-dd` text as a DATE; NULL when it is not a valid date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def row_identity() -> list[Column]:
    """Two 64-bit hashes, `hash` and `check`, that tell whole event rows apart, so that
    parameter texts of several KB never enter a shuffle.  Hashes pass over NULLs: their
    flags are hashed as well."""
    whole = [*EVENT_COLUMNS, *[F.col(c).isNull() for c in EVENT_COLUMNS]]
    return [F.xxhash64(*whole).alias("hash"), F.xxhash64(F.lit(1), *whole).alias("check")]


def _read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str) -> DataFrame:
    """Read with the declared schema after checking the stored footer against it.

    Extra stored columns (such as the `event_day` partition column) are kept after
    the declared ones.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared, what)
    extra = [stored.schema[f] for f in stored.schema.fieldNames() if f not in declared.fieldNames()]
    return spark.read.schema(T.StructType(list(declared.fields) + extra)).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Event log with the declared 30-column schema (plus `event_day` if the table has it)."""
    return _read_declared(spark, path, EVENT_SCHEMA, f"event log {path}")


def read_late_events(spark: SparkSession, path: str) -> DataFrame:
    """Late deliveries: the 30 event columns plus `loaded_at` and `load_batch`."""
    return _read_declared(spark, path, LATE_SCHEMA, f"late events {path}")


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    return _read_declared(spark, path, WINDOW_SCHEMA, f"windows {path}")


def windows_of(spark: SparkSession, path: str) -> list[ReportWindow]:
    """All reporting windows, ordered by id (the table is tiny: one row per window).
    Windows that start after their end hold no day and are left out."""
    rows = read_windows(spark, path).filter("extract_startdate <= extract_enddate").orderBy("window_id").collect()
    return [ReportWindow(r.extract_startdate, r.extract_enddate, r.window_id) for r in rows]


def window_of(spark: SparkSession, path: str, window_id: int) -> ReportWindow:
    rows = read_windows(spark, path).filter(F.col("window_id") == window_id).collect()
    if len(rows) != 1:
        raise KeyError(f"window {window_id} not found in {path}")
    r = rows[0]
    return ReportWindow(r.extract_startdate, r.extract_enddate, r.window_id)


def merged_ranges(ranges: Iterable[tuple[date, date]]) -> list[tuple[date, date]]:
    """The same days as few ranges; those that end before they start hold none."""
    out: list[tuple[date, date]] = []
    for lo, hi in sorted(r for r in ranges if r[0] <= r[1]):
        if out and (lo - out[-1][1]).days <= 1:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def date_ranges(events: DataFrame, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """Rows whose event date lies in one of the ranges, all bounds included."""
    column = "event_day" if "event_day" in events.columns else "event_date"
    # The partitioned event table prunes directories by `event_day`.  In the raw log a valid
    # date inside a range implies that the text lies in the same string range, so that
    # test is exact and reaches the Parquet reader as a pushed filter.
    kind = F.lit if column == "event_day" else lambda day: F.lit(day.isoformat())
    found, single = F.lit(False), []
    for lo, hi in merged_ranges(ranges):
        if (hi - lo).days < _LISTED:
            single += [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]
            continue
        inside = F.col(column).between(kind(lo), kind(hi))
        found |= inside if column == "event_day" else inside & event_day(column).between(F.lit(lo), F.lit(hi))
    return events.filter(found | F.col(column).isin([kind(d) for d in single]) if single else found)


def date_range(events: DataFrame, start: date, end: date) -> DataFrame:
    """Rows whose event date lies in [start, end], both inclusive."""
    return date_ranges(events, [(start, end)])


def window_events(events: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Rows of the reporting window, the 30 event columns unchanged."""
    return date_range(events, window.start, window.end).select(*EVENT_COLUMNS)


def lookback_events(events: DataFrame, window: ReportWindow = DEFAULT_WINDOW, years: int = 2) -> DataFrame:
    """Rows of the purchase-history range: `years` before the start to the day before the end."""
    lo, hi = window.lookback(years)
    if hi < lo:
        return events.limit(0).select(*EVENT_COLUMNS)
    return date_range(events, lo, hi).select(*EVENT_COLUMNS)
