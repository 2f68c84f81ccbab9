"""Live marketing channel of every visit.

The first campaign touch of each session is streaming state, keyed by session: a
micro-batch reads and updates only the sessions that it has rows of, and no session is
ever closed.  An earlier touch that arrives late replaces the one held.

Each micro-batch adds the sessions that changed to a table, as a partition of its own.
Touches only ever move to earlier ones, so the earliest row of a session is its
present one, whatever the order or number of writes; a batch that is run again after a
restart replaces its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.rules import channel_of
from martlet.operators.attribution import touch_struct
from martlet.sources.events import event_day
from martlet.sources.sinks import replace_partition
from martlet.streaming.funnel import corrected_stream

_PARTS = ("cid", "utm_source", "utm_medium")


def session_channels(changes: DataFrame) -> DataFrame:
    """One row per session, with the earliest touch that was written for it."""
    touches = changes.groupBy("max_session_id").agg(F.min("touch").alias("touch"))
    return touches.select(
        "max_session_id",
        "touch.cid",
        "touch.max_event_time_est",
        channel_of({c: F.col(f"touch.{c}") for c in _PARTS}).alias("channel_group3"),
    )


def run_session_channel_stream(
    spark: SparkSession, log_path: str, late_path: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Process all files that have arrived; returns the channel of all sessions so far."""
    touched = (
        corrected_stream(spark, log_path, late_path, max_files)
        .filter(F.col("cid").isNotNull() & event_day("event_date").isNotNull())
        .groupBy("max_session_id")
        .agg(F.min(touch_struct()).alias("touch"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partition(batch, table, "batch", batch_id)

    (
        touched.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = T.StructType(list(touched.schema)).add("batch", T.LongType())
    return session_channels(spark.read.schema(schema).parquet(table))
