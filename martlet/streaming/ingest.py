"""Continuous ingestion of event files into the event table.

Two file streams with declared schemas (the on-time log, then late deliveries)
feed a `foreachBatch` sink.  Each micro-batch is validated; good rows are
written as partition (`source`, `ingest_batch`) of the event table and bad rows
to the quarantine, each write replacing exactly that batch's partition.  The
stream's checkpoint records which files each batch read, so a restart replays an
unfinished batch with the same id and files: it rewrites the same partition, and
no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.schema import EVENT_COLUMNS, EVENT_SCHEMA, LATE_SCHEMA
from martlet.sources.ingest import validate_events
from martlet.sources.sinks import replace_partitions

STREAM_COLUMNS = EVENT_COLUMNS + ("loaded_at",)


def event_stream(spark: SparkSession, path: str, late: bool, max_files: int | None = None) -> DataFrame:
    """File stream of event rows with the declared schema; `loaded_at` NULL for on-time rows.

    A batch takes all files that have arrived, or `max_files` of them."""
    # `path` is a landing folder glob such as `<dir>/app_event_log*.parquet`.
    base = path.rsplit("/", 1)[0] if "*" in path.rsplit("/", 1)[-1] else path
    reader = spark.readStream.option("basePath", base)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if late:
        return reader.schema(LATE_SCHEMA).parquet(path).select(*STREAM_COLUMNS)
    return reader.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("loaded_at"))


def _batch_writer(table: str, quarantine: str, source: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = validate_events(batch)
        tag = [F.lit(source).alias("source"), F.lit(batch_id).cast("bigint").alias("ingest_batch")]
        # A batch is one partition: shuffled by it, all rows would meet in one task.
        replace_partitions(good.select("*", *tag), table, ["source", "ingest_batch"], rebalance=False)
        replace_partitions(bad.select("*", *tag), quarantine, ["source", "ingest_batch"], rebalance=False)

    return write


def run_ingest_stream(
    spark: SparkSession,
    path: str,
    late: bool,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Process every file available under `path`, then stop (resumable from `checkpoint`)."""
    (
        event_stream(spark, path, late, max_files)
        .writeStream.foreachBatch(_batch_writer(table, quarantine, "late" if late else "log"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType(list(LATE_SCHEMA.fields)).add("source", T.StringType()).add("ingest_batch", T.LongType())
    return spark.read.schema(schema).parquet(table).select(*STREAM_COLUMNS)
