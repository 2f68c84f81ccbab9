"""Streaming jobs reach the batch results and survive a restart."""

import os

from martlet import jobs
from martlet.plans.funnel import channel_daily_funnel
from martlet.schema import LATE_SCHEMA
from martlet.streaming.channels import run_session_channel_stream
from martlet.streaming.ingest import read_event_table, run_ingest_stream

from helpers import event, events_df

SAMPLE = "sf0.001"


def test_a_batch_of_many_files_is_not_written_by_one_task(spark, scratch):
    root = os.path.join(scratch, "stream-files")
    for i in range(3):
        events_df(spark, [event("x", i)]).coalesce(1).write.parquet(f"{root}/log{i}.parquet")
    paths = (f"{root}/{x}" for x in ("events", "quarantine", "checkpoint"))
    run_ingest_stream(spark, f"{root}/log*.parquet", False, *paths)
    table = read_event_table(spark, f"{root}/events")
    assert table.count() == 3
    assert len(table.inputFiles()) > 1


def test_session_channels_do_not_depend_on_arrival(spark, scratch):
    """Made-up deliveries, one file at a time and with a stop in between."""
    root = os.path.join(scratch, "session-channels")
    paths = [f"{root}/{x}" for x in ("log*.parquet", "late*.parquet", "table", "checkpoint")]
    first = [event("x", 50, cid="afl-1"), event("x", 60, cid="dis-2"), event("x", 5, max_session_id="s2", cid="sem")]
    second = [event("x", 10, cid="eml-3"), event("x", 10, cid="eml-2"), event("x", 9, max_session_id="s2", cid="dis")]
    third = [event("x", 20, cid="psh"), event("x", 3, max_session_id=None, cid="other"), event("x", 1)]
    spark.createDataFrame([], LATE_SCHEMA).write.parquet(f"{root}/late.parquet")
    for i, part in enumerate((first, second, third)):
        events_df(spark, part).write.parquet(f"{root}/log{i}.parquet")
        found = run_session_channel_stream(spark, *paths, max_files=1)
    got = {(r.max_session_id, r.cid, r.channel_group3) for r in found.collect()}
    assert got == {("s1", "eml-2", "Email - CRM"), ("s2", "sem", "Paid Search"), (None, "other", "Other External Campaign")}
