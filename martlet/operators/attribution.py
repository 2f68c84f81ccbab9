"""First-touch marketing attribution of sessions.

A session's channel is decided by its earliest row carrying a campaign id
(`cid`), notification rows included, ordered by `max_event_time_est`.  Ties are
broken by the smallest cid, then utm_source, then utm_medium, NULLs last, so the
result does not depend on partitioning.  The touch is found with one
aggregation (`min` over a struct) per session: a map-side partial aggregate, so
even a session holding a large share of all rows costs one small record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.rules import DEFAULT_CHANNEL, channel_of


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def touch_struct() -> Column:
    """Sortable struct whose minimum is the session's first touch."""
    parts = []
    for c in ("max_event_time_est", "cid", "utm_source", "utm_medium"):
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def first_touch(window_rows: DataFrame, session_col: str = "max_session_id") -> DataFrame:
    """One row per session (NULL sessions form one group) with its first campaign touch."""
    t = (
        window_rows.filter(F.col("cid").isNotNull())
        .groupBy(F.col(session_col).alias("max_session_id"))
        .agg(F.min(touch_struct()).alias("t"))
    )
    return t.select(
        "max_session_id",
        F.col("t.cid").alias("cid"),
        F.col("t.utm_source").alias("utm_source"),
        F.col("t.utm_medium").alias("utm_medium"),
        F.col("t.max_event_time_est").alias("max_event_time_est"),
    )


def classify_channel(touches: DataFrame, promote_social_vanity: bool = False) -> DataFrame:
    """Channel label of each session's first touch."""
    return touches.select(
        "max_session_id", channel_of(promote_social_vanity=promote_social_vanity).alias("channel_group3")
    )


def utm_fallback_channels(window_rows: DataFrame) -> DataFrame:
    """Channel of every non-NULL session, with traffic-source fallback.

    Sessions with a campaign touch use the channel rules with the social and
    vanity prefixes promoted; the others take their earliest row with a
    `utm_medium` (ties: smallest medium) and are Natural Search when it starts
    with 'organic', else Direct.
    """
    sessions = window_rows.filter(F.col("max_session_id").isNotNull())
    touched = classify_channel(first_touch(sessions), promote_social_vanity=True)
    medium = (
        sessions.filter(F.col("utm_medium").isNotNull())
        .groupBy("max_session_id")
        .agg(F.min(F.struct("max_event_time_est", "utm_medium")).alias("m"))
        .select(
            "max_session_id",
            F.when(F.col("m.utm_medium").startswith("organic"), "Natural Search")
            .otherwise(DEFAULT_CHANNEL)
            .alias("_medium_channel"),
        )
    )
    all_sessions = sessions.select("max_session_id").distinct()
    return (
        all_sessions.join(touched, "max_session_id", "left")
        .join(medium, "max_session_id", "left")
        .select(
            "max_session_id",
            F.coalesce("channel_group3", "_medium_channel", F.lit(DEFAULT_CHANNEL)).alias("channel_group3"),
        )
    )


def session_channels(window_rows: DataFrame, utm_fallback: bool = False) -> DataFrame:
    """(max_session_id, channel_group3) for the sessions that have a channel."""
    if utm_fallback:
        return utm_fallback_channels(window_rows)
    return classify_channel(first_touch(window_rows))


def attribute_session_channel(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Stamp normalized rows with their session's channel; Direct when none or NULL session."""
    ch = channels.filter(F.col("max_session_id").isNotNull()).withColumnRenamed("max_session_id", "_c_session")
    return (
        events.join(ch, events["unique_session_id"] == ch["_c_session"], "left")
        .withColumn("channel_group3", F.coalesce("channel_group3", F.lit(DEFAULT_CHANNEL)))
        .drop("_c_session")
    )
