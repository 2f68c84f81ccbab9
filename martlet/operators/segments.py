"""Login status and business type (segment) of events, devices and sessions.

Propagation steps are written as aggregate-then-join: the set of logged-in
devices, logged-in sessions and segment flags per session are each one small
aggregate (partial aggregation on the map side), joined back by key.  NULL keys
never match, as in SQL `IN`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.rules import biz_type_of, login_signal

LOGIN, LOGOUT = "LOGIN", "LOGOUT"


def login_flag_column():
    """'LOGIN' or NULL for one normalized row (lower-cased `event_name`)."""
    return F.when(login_signal(F.col("event_name"), F.col("acct_type"), F.col("max_event_params")), F.lit(LOGIN))


def biz_type_column():
    return biz_type_of(F.col("currentmode"), F.col("store_id"), F.col("cid"), F.col("utm_campaign"), F.col("max_event_params"))


def flag_login(events: DataFrame) -> DataFrame:
    return events.withColumn("login_status", login_flag_column())


def classify_biz_type(events: DataFrame) -> DataFrame:
    return events.withColumn("biz_type", biz_type_column())


def logged_in_devices(flagged: DataFrame) -> DataFrame:
    """Devices with any LOGIN row; one row each."""
    return (
        flagged.filter((F.col("login_status") == LOGIN) & F.col("app_instance_id").isNotNull())
        .select(F.col("app_instance_id").alias("_l_device"))
        .distinct()
    )


def propagate_device_login(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """LOGIN on every row of a logged-in device, earlier rows included; else LOGOUT."""
    return (
        rows.drop("login_status")
        .join(devices, rows["app_instance_id"] == devices["_l_device"], "left")
        .withColumn("login_status", F.when(F.col("_l_device").isNotNull(), LOGIN).otherwise(LOGOUT))
        .drop("_l_device")
    )


def logged_in_sessions(rows: DataFrame) -> DataFrame:
    """Non-NULL sessions with any device-level LOGIN row."""
    return (
        rows.filter((F.col("login_status") == LOGIN) & F.col("unique_session_id").isNotNull())
        .select(F.col("unique_session_id").alias("_l_session"))
        .distinct()
    )


def propagate_session_login(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """LOGIN on every row of a logged-in session; NULL sessions are LOGOUT."""
    return (
        rows.drop("login_status")
        .join(sessions, rows["unique_session_id"] == sessions["_l_session"], "left")
        .withColumn("login_status", F.when(F.col("_l_session").isNotNull(), LOGIN).otherwise(LOGOUT))
        .drop("_l_session")
    )


def session_segments(rows: DataFrame, biz_col: str = "biz_type") -> DataFrame:
    """Per non-NULL session: whether any row is SMB and whether any is EPP."""
    return (
        rows.filter(F.col("unique_session_id").isNotNull())
        .groupBy(F.col("unique_session_id").alias("_s_session"))
        .agg(
            F.max(F.col(biz_col) == "SMB").alias("_s_smb"),
            F.max(F.col(biz_col) == "EPP").alias("_s_epp"),
        )
    )


def resolved_biz_types(smb, epp, own):
    """(first pass, second pass) business type from session flags and the row's own value."""
    pass1 = F.when(F.coalesce(smb, F.lit(False)), "SMB").when(F.coalesce(epp, F.lit(False)), "EPP").otherwise(own)
    pass2 = F.when(F.coalesce(smb, F.lit(False)), "SMB").when(F.coalesce(epp, F.lit(False)), "EPP").otherwise("B2C")
    return pass1, pass2


def resolve_session_biz_type(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Adds `biz_type_pass1` (SMB > EPP > own value) and `biz_type` (SMB > EPP > B2C).

    Rows with a NULL session keep their own value in pass 1 and are B2C in pass 2.
    """
    joined = rows.join(segments, rows["unique_session_id"] == segments["_s_session"], "left")
    pass1, pass2 = resolved_biz_types(F.col("_s_smb"), F.col("_s_epp"), F.col("biz_type"))
    return joined.withColumn("biz_type_pass1", pass1).withColumn("biz_type", pass2).drop(
        "_s_session", "_s_smb", "_s_epp"
    )
