"""Noise removal and normalization of the window's raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.config import DEFAULT_COUNTRY, NOISE_EVENT_NAMES
from martlet.schema import EVENT_COLUMNS


def is_noise(event_name: str = "event_name"):
    """NULL names and the exact notification names (case-sensitive, untrimmed)."""
    c = F.col(event_name)
    return c.isNull() | c.isin(*NOISE_EVENT_NAMES)


def drop_noise_events(events: DataFrame) -> DataFrame:
    """Drop notification noise and unnamed rows; case variants survive."""
    return events.filter(~is_noise())


def normalize_events(events: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Constant country code, lower-cased names, the session id renamed.

    Expects rows that already passed :func:`drop_noise_events`.
    """
    out = [F.lit(country).alias("country_cd")]
    for c in EVENT_COLUMNS:
        if c in ("event_name", "webview_event_name"):
            out.append(F.lower(F.col(c)).alias(c))
        elif c == "max_session_id":
            out.append(F.col(c).alias("unique_session_id"))
        else:
            out.append(F.col(c))
    return events.select(*out)
