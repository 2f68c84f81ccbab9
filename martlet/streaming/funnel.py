"""Streaming funnel per first-touch channel and streaming daily active devices.

Both read the corrected event log as a stream (on-time files, then late
deliveries, bad late rows dropped) and keep no date open or closed: a late row
updates its date's figures whenever it arrives, so the final tables do not
depend on arrival order.

* Active devices: streaming de-duplication on (date, platform, device) followed
  by a count per (date, platform).  Each trigger writes the complete result, which
  is small (dates x platforms), as a version of its own; readers take the newest.
* Channel funnel: a session's channel depends on its first campaign touch,
  which can arrive after the session's other rows, and Spark cannot chain the
  two aggregations in one streaming query.  Each micro-batch therefore appends
  its own first touches and its visit flags to two state tables, as partitions
  named by the batch, and computes the funnel anew for the dates it affects: those
  of its rows, and those of sessions whose first touch it moves.  No state is
  rewritten, and a replayed batch replaces just what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.config import ACTIVE_EVENT
from martlet.functions.rules import DEFAULT_CHANNEL, channel_of
from martlet.operators.attribution import touch_struct
from martlet.operators.cleaning import drop_noise_events
from martlet.plans.funnel import FUNNEL_STEPS, visit_flags
from martlet.sources.events import event_day
from martlet.sources.ingest import validate_events
from martlet.sources.sinks import replace_partition, replace_partitions
from martlet.streaming.ingest import event_stream

TOUCH_KEY = "max_session_id"
FUNNEL_SCHEMA = "channel_group3 string, " + ", ".join(f"{s} bigint" for s in FUNNEL_STEPS) + ", event_date string"


def corrected_stream(spark: SparkSession, log_path: str, late_path: str, max_files: int | None = None) -> DataFrame:
    """On-time and good late rows as one stream (duplicates are harmless downstream)."""
    log = event_stream(spark, log_path, late=False, max_files=max_files)
    late = event_stream(spark, late_path, late=True, max_files=max_files)
    good_late, _ = validate_events(late)
    return log.unionByName(good_late)


# ------------------------------------------------------------ active devices
def daily_active_devices(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL devices with a user_engagement row per (stored date, platform)."""
    active = rows.filter(F.lower("event_name") == ACTIVE_EVENT).dropDuplicates(["event_date", "platform", "app_instance_id"])
    return active.groupBy("event_date", "platform").agg(F.count("app_instance_id").alias("active_devices"))


def run_active_devices_stream(
    spark: SparkSession, log_path: str, late_path: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Process all files that have arrived; returns the newest version of the counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partition(batch, table, "version", batch_id)

    (
        daily_active_devices(corrected_stream(spark, log_path, late_path, max_files))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    versions = spark.read.schema("event_date string, platform string, active_devices bigint, version bigint").parquet(table)
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(newest, "version", "left_semi").drop("version")


# ------------------------------------------------------------ channel funnel
def _first_touches(batch: DataFrame) -> DataFrame:
    """First campaign touch of each session in the batch."""
    touched = batch.filter(F.col("cid").isNotNull() & F.col(TOUCH_KEY).isNotNull())
    return touched.groupBy(TOUCH_KEY).agg(F.min(touch_struct()).alias("touch"))


def funnel_of(flags: DataFrame, touches: DataFrame) -> DataFrame:
    """Visits by date and first-touch channel, from state rows of any number of batches."""
    visits = flags.groupBy("event_date", TOUCH_KEY).agg(*[F.max(s).alias(s) for s in FUNNEL_STEPS])
    parts = {c: F.col(f"touch.{c}") for c in ("cid", "utm_source", "utm_medium")}
    channels = (
        touches.groupBy(F.col(TOUCH_KEY).alias("_session"))
        .agg(F.min("touch").alias("touch"))
        .select("_session", channel_of(parts).alias("channel_group3"))
    )
    return (
        visits.join(channels, F.col(TOUCH_KEY) == F.col("_session"), "left")
        .withColumn("channel_group3", F.coalesce("channel_group3", F.lit(DEFAULT_CHANNEL)))
        .groupBy("event_date", "channel_group3")
        .agg(*[F.count(F.when(F.col(s), F.col(TOUCH_KEY))).alias(s) for s in FUNNEL_STEPS])
    )


def run_channel_funnel_stream(
    spark: SparkSession,
    log_path: str,
    late_path: str,
    state_dir: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Process all files that have arrived; returns the funnel of all dates so far."""
    touch_path, flag_path = f"{state_dir}/touches", f"{state_dir}/visit_flags"

    def write(batch: DataFrame, batch_id: int) -> None:
        new_touches, new_flags = _first_touches(batch), visit_flags(drop_noise_events(batch))
        replace_partition(new_touches, touch_path, "batch", batch_id)
        replace_partition(new_flags, flag_path, "batch", batch_id)

        def state(schema: T.StructType, path: str) -> DataFrame:
            rows = spark.read.schema(T.StructType(list(schema)).add("batch", T.LongType())).parquet(path)
            return rows.filter(F.col("batch") <= batch_id)

        touches, flags = state(new_touches.schema, touch_path), state(new_flags.schema, flag_path)
        own = F.col("batch") == batch_id
        first = touches.groupBy(TOUCH_KEY).agg(
            F.min(F.when(own, F.col("touch"))).alias("now"), F.min(F.when(~own, F.col("touch"))).alias("before")
        )
        moved = first.filter(F.col("now").isNotNull() & (F.col("before").isNull() | (F.col("now") < F.col("before"))))
        dates = (
            flags.filter(own)
            .select("event_date")
            .union(flags.join(moved, TOUCH_KEY, "left_semi").select("event_date"))
            .distinct()
        )
        replace_partitions(funnel_of(flags.join(dates, "event_date", "left_semi"), touches), table, ["event_date"])

    (
        corrected_stream(spark, log_path, late_path, max_files)
        .filter(event_day("event_date").isNotNull())
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(FUNNEL_SCHEMA).parquet(table).select("event_date", "channel_group3", *FUNNEL_STEPS)
