"""Sketch estimates stay within 5 %; plans stay on built-in operators and push
date filters to the scan; report laws hold."""

import os

from pyspark.sql import functions as F

from martlet import jobs
from martlet.config import ReportWindow
from martlet.plans.funnel import FUNNEL_STEPS
from martlet.plans.reports import TrafficReport
from martlet.sources.events import read_events, window_events


def test_approx_funnel_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {(r.event_date, r.channel_group3): r for r in jobs.channel_daily_funnel(spark, d).collect()}
    approx = {(r.event_date, r.channel_group3): r for r in jobs.approx_channel_funnel(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for s in FUNNEL_STEPS:
            assert abs(approx[k][s] - e[s]) <= 0.05 * e[s], (k, s)


def test_approx_active_users_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {(r.period, r.period_key, r.platform): r.active_devices for r in jobs.approx_active_users(spark, d).collect()}
    ev = read_events(spark, f"{d}/app_event_log.parquet").filter(
        (F.lower("event_name") == "user_engagement") & F.col("app_instance_id").isNotNull()
    )
    day = ev.groupBy("event_date", "platform").agg(F.count_distinct("app_instance_id").alias("n")).collect()
    assert {("day", r.event_date, r.platform) for r in day} == {k for k in got if k[0] == "day"}
    for r in day:
        assert abs(got[("day", r.event_date, r.platform)] - r.n) <= 0.05 * r.n


def test_plan_has_no_python_and_pushes_dates(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    ev = read_events(spark, f"{d}/app_event_log.parquet")
    scan_plan = window_events(ev, ReportWindow.of("2024-10-02"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan_plan and "event_date" in scan_plan.split("PushedFilters")[1][:300]
    report = TrafficReport(ev, ReportWindow.of("2024-10-02"))
    for df in (report.fact.cube_plan, report.traffic_mart):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = jobs.traffic_mart(spark, d, window=1).collect() + jobs.traffic_mart_by_window(spark, d).filter("window_id = 3").drop("window_id").collect()
    for r in rows:
        assert r.dot_com_visit == r.entry == r.shopper_visit
    total = {}
    channels = {}
    for r in rows:
        key = (r.event_date_local, r.biz_type, r.platform, r.product_division)
        if r.channel_group3 == "Total":
            total[key] = r
        else:
            acc = channels.setdefault(key, [0] * 7)
            for i, m in enumerate(("shopper_visit", "bounce", "pdp_visit", "add_to_cart_visit", "cart_page_visit",
                                   "checkout_page_visit", "order_visit")):
                acc[i] += r[m]
    for key, acc in channels.items():
        t = total[key]
        assert acc == [t.shopper_visit, t.bounce, t.pdp_visit, t.add_to_cart_visit, t.cart_page_visit,
                       t.checkout_page_visit, t.order_visit]
    for (day, biz, platform, division), t in total.items():
        if division != "ALL":
            a = total[(day, biz, platform, "ALL")]
            for m in ("shopper_visit", "pdp_visit", "order_visit", "adobe_app_total_unique_visitor", "orders"):
                assert a[m] >= t[m]
