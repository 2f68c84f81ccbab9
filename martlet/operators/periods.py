"""Durations, calendar keys and first-open sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.config import FIRST_OPEN_PATTERN

# Divisor turning epoch-microsecond differences into the mart's duration unit:
# tenths of a second by default (10^7), seconds with the session_seconds correction.
DEFAULT_DURATION_DIVISOR = 10_000_000
SECONDS_DIVISOR = 1_000_000


def duration_micros() -> Column:
    return F.col("max_event_timestamp_micros") - F.col("min_event_timestamp_micros")


def event_duration(rows: DataFrame, divisor: int = DEFAULT_DURATION_DIVISOR) -> DataFrame:
    """`timespenttotal`: measured duration of each row as a double."""
    return rows.withColumn("timespenttotal", duration_micros().cast("double") / F.lit(float(divisor)))


def month_key(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def week_key(day: Column, iso_week_year: bool = False) -> Column:
    """Calendar year (default) or ISO week-numbering year, '-W', unpadded ISO week."""
    year = F.extract(F.lit("YEAROFWEEK"), day) if iso_week_year else F.year(day)
    return F.concat(year.cast("string"), F.lit("-W"), F.weekofyear(day).cast("string"))


def calendar_keys(rows: DataFrame, iso_week_year: bool = False) -> DataFrame:
    """Date, month and week keys of each distinct `event_date`."""
    day = F.to_date("event_date", "yyyy-MM-dd")
    return (
        rows.select("event_date")
        .distinct()
        .select(
            "event_date",
            day.alias("event_date_form"),
            month_key(day).alias("event_date_mau"),
            week_key(day, iso_week_year).alias("event_date_wau"),
        )
    )


def is_first_open() -> Column:
    return F.coalesce(F.col("event_name").rlike(FIRST_OPEN_PATTERN), F.lit(False))


def flag_first_open_session(rows: DataFrame) -> DataFrame:
    """Per (date, session), NULL sessions of a date forming one group: any first-open row."""
    return rows.groupBy("event_date", "unique_session_id").agg(F.max(is_first_open()).alias("first_open_visit"))
