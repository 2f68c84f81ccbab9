"""Validation and quarantine, idempotent late batches, the late-event merge and
the restatement of affected windows."""

import os

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.sources.events import read_events

from helpers import buy, event, events_df


def test_ingest_writes_partitioned_table(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    out = jobs.ingest_traffic_raw(spark, d, out_dir=os.path.join(scratch, "ingest"))
    raw = read_events(spark, f"{d}/app_event_log.parquet")
    assert out.count() == raw.count()  # the sample has no bad rows
    assert "event_day" in out.columns
    table = read_events(spark, os.path.join(scratch, "ingest", "martlet", "events"))
    assert table.filter(F.col("event_day") == F.lit("2024-10-01").cast("date")).count() == raw.filter(
        F.col("event_date") == "2024-10-01"
    ).count()


def test_restatement_recomputes_affected_windows(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    restated = jobs.restate_traffic_mart(spark, d, out_dir=os.path.join(scratch, "restate"))
    ids = {r.window_id for r in restated.select("window_id").distinct().collect()}
    assert ids and ids <= {1, 2, 3, 4, 5, 6}
    keys = restated.groupBy("window_id", "event_date_local", "biz_type", "platform", "product_division", "channel_group3").count()
    assert keys.filter("count > 1").count() == 0


def test_bad_order_amount_fails_the_report(spark):
    from martlet.config import ReportWindow
    from martlet.plans.reports import TrafficReport

    with pytest.raises(Exception, match="not a number"):
        TrafficReport(events_df(spark, [buy("tv-55", "t1", value="12 990")]), ReportWindow.of("2024-10-02")).daily_division_rollup.collect()


def test_report_from_ingested_tables(spark, data_root, scratch):
    """The report over the ingested, day-partitioned table and its purchase-day
    table equals the report over the raw export."""
    from martlet.config import ReportWindow
    from martlet.plans.reports import TrafficReport

    from helpers import normalize

    d = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "ingested")
    jobs.ingest_traffic_raw(spark, d, out_dir=out)
    events = read_events(spark, jobs.output_path(spark, d, "events", out))
    days = spark.read.parquet(jobs.output_path(spark, d, "purchase_days", out))
    window = ReportWindow.of("2024-10-01", "2024-10-31")
    raw = read_events(spark, f"{d}/app_event_log.parquet")
    want = TrafficReport(raw, window).traffic_mart.collect()
    got = TrafficReport(events, window, purchase_days=days).traffic_mart.collect()
    assert normalize(got) == normalize(want)
