"""Runs over logs that changed since the last run, on small made-up logs."""

import os
from datetime import date, datetime

import pytest

from martlet import jobs
from martlet.config import ReportWindow
from martlet.plans.reports import TrafficReport
from martlet.schema import EVENT_COLUMNS, LATE_SCHEMA
from martlet.streaming.funnel import run_channel_funnel_stream

from helpers import buy, event, events_df


@pytest.fixture
def folder(scratch, request):
    path = os.path.join(scratch, request.node.name)
    os.makedirs(path)
    return path


def late_df(spark, rows):
    return spark.createDataFrame(
        [(*[r[c] for c in EVENT_COLUMNS], datetime(2024, 10, 9), batch) for batch, r in rows], LATE_SCHEMA
    )


def test_amounts_outside_all_windows_are_not_read(spark):
    log = [buy("tv-1", "t1"), buy("tv-1", "t2", day="2024-10-05", value="N/A"), buy("tv-1", "t3", day="2024-10-08")]
    windows = [ReportWindow.of("2024-10-02", window_id=1), ReportWindow.of("2024-10-08", window_id=2)]
    report = TrafficReport(events_df(spark, log), windows).traffic_mart
    assert {r.window_id for r in report.collect()} == {1, 2}


def test_report_returns_only_dates_of_this_run(spark, folder):
    window = ReportWindow.of("2024-10-01", "2024-10-31")
    for days in (["2024-10-02", "2024-10-03"], ["2024-10-03"]):
        events_df(spark, [event("view_item", day=d) for d in days]).write.mode("overwrite").parquet(f"{folder}/app_event_log.parquet")
        found = jobs.traffic_mart(spark, folder, window, out_dir=f"{folder}/out").collect()
        assert {r.event_date_local for r in found} == set(days)


def test_streamed_funnel_leaves_out_invalid_dates(spark, folder):
    bad = event("view_item")
    bad["event_date"] = "2024-13-40"
    events_df(spark, [event("view_item"), bad]).write.parquet(f"{folder}/log.parquet")
    late_df(spark, []).write.parquet(f"{folder}/late.parquet")
    found = run_channel_funnel_stream(
        spark, f"{folder}/log*.parquet", f"{folder}/late*.parquet", f"{folder}/state", f"{folder}/funnel", f"{folder}/checkpoint"
    )
    assert [r.event_date for r in found.collect()] == ["2024-10-02"]
