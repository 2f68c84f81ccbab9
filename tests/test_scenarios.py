"""Hand-computed scenarios on small event logs built by the tests.

Each scenario checks figures worked out by hand and, for the default options,
that all counts equal those taken one by one from the fact rows.
"""

import pytest
from pyspark.sql import functions as F

from martlet.config import MartOptions, ReportWindow
from martlet.plans.reports import TrafficReport
from martlet.plans.stages import MartStages
from martlet.sources.events import read_events

from brute_force import assert_counts
from helpers import buy, event, events_df, normalize


def run(spark, rows, start="2024-10-02", end=None, options=None, check_counts=True):
    report = TrafficReport(events_df(spark, rows), ReportWindow.of(start, end or start), options)
    got = report.traffic_mart.collect()
    if check_counts and options is None:
        assert_counts(report)
    return {(r.event_date_local, r.biz_type, r.platform, r.product_division, r.channel_group3): r.asDict() for r in got}


def total(rep, day="2024-10-02", biz="B2C", platform="Android", division="ALL"):
    return rep[(day, biz, platform, division, "Total")]


def test_full_funnel(spark):
    rows = [
        event("session_start", 0),
        event("view_item", 1, item_id="tv-55"),
        event("add_to_cart", 2, item_id="tv-55"),
        event("viewing_cart", 3),
        buy("tv-55", "t1", 4),
    ]
    rep = run(spark, rows)
    t = total(rep)
    for m in ("shopper_visit", "pdp_visit", "add_to_cart_visit", "cart_page_visit", "order_visit", "orders",
              "adobe_app_new_ordered_visitor"):
        assert t[m] == 1, m
    assert t["revenue"] == 1000
    assert sorted(k[3:] for k in rep) == sorted(
        (d, c) for d in ("VD", "Others", "ALL") for c in ("Total", "Direct")
    )


def test_revenue_multiplied_by_carts_and_history(spark):
    rows = [
        event("add_to_cart", 1, item_id="tv-55"),
        event("add_to_cart", 2, item_id="mob-1"),
        buy("tv-55", "t1", 3),
    ] + [buy("tv-55", f"old{d}", 0, day=f"2024-09-0{d}", max_session_id=f"old{d}") for d in (1, 2, 3)]
    t = total(run(spark, rows))
    assert (t["revenue"], t["orders"], t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"]) == (6000, 1, 0, 1)


def test_order_amount_in_every_division(spark):
    rep = run(spark, [buy("tv-55,mob-1", "t1", 1)])
    assert total(rep, division="VD")["revenue"] == 1000
    assert total(rep, division="IM")["revenue"] == 1000
    assert total(rep)["revenue"] == 2000
    assert total(rep)["orders"] == 1


def test_guest_purchase_counts_as_visit_only(spark):
    t = total(run(spark, [buy("tv-55", "t1", 1, user_id=None)]))
    assert (t["order_visit"], t["orders"], t["revenue"]) == (1, 0, 0)


def test_buyer_new_and_returning_at_once(spark):
    rows = [buy("tv-55", "t0", 0, day="2024-09-01", max_session_id="s0"), buy("tv-55", "t1", 1)]
    rep = run(spark, rows, "2024-10-01", "2024-10-03")
    t = total(rep)
    assert (t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"], t["revenue"]) == (1, 1, 2000)
    fixed = run(spark, rows, "2024-10-01", "2024-10-03", options=MartOptions(exclusive_buyers=True))
    t = total(fixed)
    assert (t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"]) == (0, 1)


def test_time_spent(spark):
    s = 1_000_000
    rows = [
        event("session_start", 0, max_session_id="A"),
        event("screen_view", 100, max_session_id="A", min_event_timestamp_micros=event("x", 0)["max_event_timestamp_micros"]),
        event("session_start", 0, max_session_id="B"),
        event("screen_view", 200, max_session_id="B", min_event_timestamp_micros=event("x", 100)["max_event_timestamp_micros"]),
        event("screen_view", 400, max_session_id="B", min_event_timestamp_micros=event("x", 0)["max_event_timestamp_micros"]),
    ]
    assert s
    assert total(run(spark, rows))["time_spent"] == 28
    assert total(run(spark, rows, options=MartOptions(session_seconds=True)))["time_spent"] == 250


def test_first_touch_channel(spark):
    rows = [
        event("screen_view", 0, max_session_id="A"),
        event("screen_view", 1, max_session_id="A", cid="x-afl"),
        event("screen_view", 2, max_session_id="A", cid="smc-a"),
        event("screen_view", 3, max_session_id="B", utm_medium="organic"),
    ]
    stages = MartStages(events_df(spark, rows), ReportWindow.of("2024-10-02"))
    got = {r.max_session_id: r.channel_group3 for r in stages.channels.collect()}
    assert got == {"A": "Affiliate"}
    rep = run(spark, rows)
    assert ("2024-10-02", "B2C", "Android", "ALL", "Affiliate") in rep
    assert ("2024-10-02", "B2C", "Android", "ALL", "Direct") in rep
    fb = MartStages(events_df(spark, rows), ReportWindow.of("2024-10-02"), MartOptions(utm_fallback=True))
    assert {r.max_session_id: r.channel_group3 for r in fb.channels.collect()} == {"A": "Affiliate", "B": "Natural Search"}


def test_unknown_segment_loses_cart(spark):
    rows = [event("add_to_cart", 1, item_id="tv-55", currentmode=None), event("viewing_cart", 2)]
    t = total(run(spark, rows))
    assert (t["add_to_cart_visit"], t["cart_page_visit"]) == (1, 0)
    fixed = total(run(spark, rows, options=MartOptions(resolved_cart_segment=True)))
    assert fixed["cart_page_visit"] == 1


def test_cart_view_before_add(spark):
    t = total(run(spark, [event("viewing_cart", 1), event("add_to_cart", 2, item_id="tv-55")]))
    assert t["cart_page_visit"] == 0


def test_side_by_side_item_lists(spark):
    rep = run(spark, [event("view_item", 1, item_id="tv-55", sku="a,b")])
    assert total(rep, division="VD")["pdp_visit"] == 1
    assert total(rep, division="Others")["pdp_visit"] == 1


def test_history_without_items_is_ignored(spark):
    rows = [buy(None, "t0", 0, day="2024-09-01", max_session_id="s0"), buy("tv-55", "t1", 1)]
    t = total(run(spark, rows))
    assert (t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"]) == (1, 0)


def test_purchase_multiplicity(spark):
    apart = [buy("tv-55", "t1", 1), buy("tv-55", "t2", 2)]
    t = total(run(spark, apart))
    assert (t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"]) == (1, 0)
    together = [buy("tv-55", "t1", 1), buy("tv-55", "t2", 1)]
    t = total(run(spark, together))
    assert (t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"]) == (0, 1)


def test_week_keys_across_new_year(spark):
    rows = [
        event("user_engagement", 0, day="2024-12-31", app_instance_id="d2"),
        event("user_engagement", 0, day="2025-01-01", app_instance_id="d2"),
    ]
    rep = run(spark, rows, "2024-12-31", "2025-01-01")
    assert total(rep, day="2024-12-31")["adobe_app_weekly_active_user"] == 1
    assert total(rep, day="2025-01-01")["adobe_app_weekly_active_user"] == 1
    r = TrafficReport(events_df(spark, rows), ReportWindow.of("2024-12-31", "2025-01-01"))
    assert sorted(x.period for x in r.weekly_active.collect()) == ["2024-W1", "2025-W1"]
    iso = TrafficReport(events_df(spark, rows), ReportWindow.of("2024-12-31", "2025-01-01"), MartOptions(iso_week_year=True))
    assert [(x.period, x.adobe_app_weekly_active_user) for x in iso.weekly_active.collect()] == [("2025-W1", 1)]


def test_first_touch_tie_break(spark):
    rows = [event("screen_view", 1, cid="x-afl"), event("screen_view", 1, cid="smc-a", app_instance_id="d9")]
    stages = MartStages(events_df(spark, rows), ReportWindow.of("2024-10-02"))
    assert stages.channels.first().channel_group3 == "Social (Paid)"


def test_noise_names_are_case_sensitive(spark):
    rows = [event("notification_receive", 1), event(None, 2), event("Notification_Receive", 3)]
    kept = MartStages(events_df(spark, rows), ReportWindow.of("2024-10-02")).kept_rows.collect()
    assert [r.event_name for r in kept] == ["Notification_Receive"]


def test_amount_rounding_and_bad_amount(spark):
    t = total(run(spark, [buy("tv-55", "t1", 1, value="1,234.5")]))
    assert t["revenue"] == 1235
    with pytest.raises(Exception, match="not a number"):
        TrafficReport(events_df(spark, [buy("tv-55", "t1", 1, value="n/a")]), ReportWindow.of("2024-10-02")).traffic_mart.collect()


def test_session_segment(spark):
    rows = [event("screen_view", 1, currentmode="b2b"), event("screen_view", 2, store_id="st1"), event("screen_view", 3)]
    rep = run(spark, rows)
    assert {k[1] for k in rep} == {"SMB"}


def test_login_spreads_over_device_then_session(spark):
    rows = [event("screen_view", 1, max_session_id="A"), event("login", 2, max_session_id="B")]
    stages = MartStages(events_df(spark, rows), ReportWindow.of("2024-10-02"))
    assert {r.login_status for r in stages.session_login_rows().collect()} == {"LOGIN"}


def test_null_session(spark):
    rows = [event("login", 1, max_session_id=None, currentmode="b2b")]
    rep = run(spark, rows)
    (key,) = [k for k in rep if k[3] == "ALL" and k[4] == "Total"]
    assert key[1] == "B2C"
    t = rep[key]
    assert (t["shopper_visit"], t["adobe_app_total_unique_visitor"], t["adobe_app_login_unique_visitor"]) == (0, 1, 0)
    assert ("2024-10-02", "B2C", "Android", "ALL", "Direct") in rep


def test_null_device(spark):
    rep = run(spark, [event("view_item", 1, item_id="tv-55", app_instance_id=None)])
    t = total(rep)
    assert (t["pdp_visit"], t["adobe_app_total_unique_visitor"]) == (1, 0)
    assert ("2024-10-02", "B2C", "Android", "Others", "Total") in rep


def test_null_platform(spark):
    rows = [event("session_start", 0, platform=None), event("user_engagement", 1, platform=None)]
    t = total(run(spark, rows), platform=None)
    assert t["adobe_app_active_user"] == 1
    assert t["adobe_app_monthly_active_user"] is None
    assert t["adobe_app_weekly_active_user"] is None
    assert t["time_spent"] is None


def test_repeated_rows_change_nothing(spark):
    rows = [
        event("session_start", 0),
        event("view_item", 1, item_id="tv-55,mob-1"),
        event("add_to_cart", 2, item_id="tv-55"),
        event("viewing_cart", 3),
        buy("tv-55", "t1", 4),
    ]
    assert run(spark, rows) == run(spark, rows + rows[1:], check_counts=False)


def test_corrected_revenue_counts_each_order_once(spark):
    rows = [
        event("add_to_cart", 1, item_id="tv-55"),
        event("add_to_cart", 2, item_id="mob-1"),
        buy("tv-55", "t1", 3),
    ] + [buy("tv-55", f"old{d}", 0, day=f"2024-09-0{d}", max_session_id=f"old{d}") for d in (1, 2, 3)]
    t = total(run(spark, rows, options=MartOptions.corrected()))
    assert (t["revenue"], t["orders"]) == (1000, 1)
    assert (t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"]) == (0, 1)


def test_corrected_report_counts_guest_orders(spark):
    rows = [buy("tv-55", "t1", 1, user_id=None), event("purchase", 2, line_items="mob-1", transaction_id="t2", value="250")]
    t = total(run(spark, rows, options=MartOptions(guest_orders=True)))
    assert (t["order_visit"], t["orders"], t["revenue"]) == (1, 2, 1250)


def test_buyers_are_new_or_returning_but_not_both(spark):
    """Two orders at one instant make a repeat purchase, a third one later does not."""
    rows = [buy("tv-55", "t1", 1), buy("tv-55", "t2", 1), buy("tv-55", "t3", 9)]
    t = total(run(spark, rows, options=MartOptions(exclusive_buyers=True)))
    assert (t["adobe_app_new_ordered_visitor"], t["adobe_app_exist_ordered_visitor"]) == (0, 1)


def test_session_seconds_keep_a_null_platform(spark):
    start = event("session_start", 0, platform=None)
    end = event("view_item", 40, item_id="tv-55", platform=None)
    end["min_event_timestamp_micros"] -= 30_000_000
    report = TrafficReport(
        events_df(spark, [start, end]), ReportWindow.of("2024-10-02"), MartOptions(session_seconds=True), with_history=False
    )
    assert {(r.platform, r.product_division, r.time_spent) for r in report.time_spent.collect()} == {
        (None, "VD", 30),
        (None, "Others", 30),
        (None, "ALL", 30),
    }


def test_bad_amount_without_an_order_id_fails_the_report(spark):
    with pytest.raises(Exception, match="order amount is not a number"):
        run(spark, [buy("tv-55", None, 1, value="N/A")])


def test_outer_white_space_of_amounts_is_ignored(spark):
    assert total(run(spark, [buy("tv-55", "t1", 1, value="\t1,250\n")]))["revenue"] == 1250


def test_devices_by_login_install_and_first_open(spark):
    rows = [
        event("first_open", 0),
        event("user_engagement", 1),
        event("app_remove", 2, app_instance_id="d2", max_session_id="s2"),
        event("user_engagement", 3, app_instance_id="d2", max_session_id="s2"),
        event("login", 4, app_instance_id="d3", max_session_id="s3"),
    ]
    t = total(run(spark, rows))
    names = ("app_install", "adobe_app_active_user", "adobe_app_new_active_user", "adobe_app_login_unique_visitor")
    assert [t[n] for n in names] == [1, 2, 1, 1]


@pytest.mark.parametrize("window", [ReportWindow.of("2024-10-01", "2024-10-31"), ReportWindow.of("2024-12-28", "2025-01-03")])
def test_counts_on_the_sample(spark, data_root, window):
    events = read_events(spark, f"{data_root}/sf0.01/app_event_log.parquet")
    assert_counts(TrafficReport(events, window))


def test_counts_do_not_read_the_history(spark, data_root):
    events = read_events(spark, f"{data_root}/sf0.001/app_event_log.parquet")
    window = ReportWindow.of("2024-10-01", "2024-10-31")
    scans = [
        TrafficReport(events, window, with_history=x).fact.cube_plan._jdf.queryExecution().optimizedPlan().toString()
        for x in (True, False)
    ]
    assert ["2022-10-01" in x for x in scans] == [True, False]


def test_windows_computed_together_equal_each_alone(spark):
    """Made-up purchases, carts and logins on days that only some of the windows hold."""
    rows = [
        buy("tv-55", "t0", 0, day="2022-10-02"),
        buy("tv-55", "t1", 0, day="2024-09-30"),
        event("view_item", 0, day="2024-10-01", item_id="mob-1", cid="eml-1"),
        event("login", 1, day="2024-10-01"),
        event("add_to_cart", 2, day="2024-10-02", item_id="tv-55", cid="sem-1"),
        event("viewing_cart", 3, day="2024-10-02"),
        event("user_engagement", 4, day="2024-10-02", platform=None),
        buy("tv-55,mob-1", "t1", 5, day="2024-10-02", value="7"),
        buy("mob-1", "t2", 0, day="2024-10-03", currentmode="b2b"),
    ]
    spans = [("2024-10-02", "2024-10-02"), ("2024-10-01", "2024-10-03"), ("2024-10-03", "2024-10-03"), ("2025-03-01", "2025-03-02")]
    windows = [ReportWindow.of(*days, window_id=i) for i, days in enumerate(spans, 5)]
    log = events_df(spark, rows)
    together = TrafficReport(log, windows).traffic_mart.collect()
    alone = [(w.window_id, *row) for w in windows for row in TrafficReport(log, w).traffic_mart.collect()]
    assert len(alone) > 20
    assert normalize(together) == normalize(alone)


def test_stages_after_a_stored_one_stay_the_same(spark, tmp_path):
    rows = [
        event("login", 0, cid="sem-1"),
        event("add_to_cart", 1, item_id="tv-55,mob-1"),
        event("viewing_cart", 2),
        buy("tv-55", "t0", 0, day="2024-09-30"),
        buy("tv-55", "t1", 3),
    ]
    log, window = events_df(spark, rows), ReportWindow.of("2024-10-02")
    stored, lazy = MartStages(log, window), MartStages(log, window)
    for name in MartStages.NAMES:
        stored.store(name, str(tmp_path / name))
    assert stored.fact.count() > 4
    assert "max_event_params" not in stored.fact._jdf.queryExecution().optimizedPlan().toString()
    for name in ("item_rows", "carts", "fact"):
        assert normalize(stored[name].collect()) == normalize(lazy[name].collect())


def test_rows_of_one_event_share_their_divisions(spark):
    """Made-up rows of one moment: an event has the items of all its rows, in any visit."""
    rows = [
        event("view_item", 1, item_id="tv-55"),
        event("VIEW_ITEM", 1, item_id="mob-1", max_session_id="s2"),
        event("view_item", 1, max_session_id=None),
        event("view_item", 2, item_id="tv-55", max_session_id="s3"),
    ]
    rep = run(spark, rows)
    visits = {d: total(rep, division=d)["pdp_visit"] for d in ("IM", "VD", "ALL")}
    assert visits == {"IM": 2, "VD": 3, "ALL": 3}


def test_rows_are_dealt_once(spark):
    """From the narrowed rows to the entity cube, most rows pass a single shuffle."""
    cube = TrafficReport(events_df(spark, [event("view_item")]), ReportWindow.of("2024-10-02"), with_history=False).fact.cube_plan
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Scan ")[0].count("Exchange hashpartitioning") == 1
