"""Order and channel-rule reports on small made-up logs."""

from decimal import Decimal

import pytest

from martlet.config import ReportWindow
from martlet.functions import rules
from martlet.functions.rules import Rule
from martlet.plans.funnel import rule_impact
from martlet.plans.orders import credit_channels, reconcile_orders
from martlet.plans.reports import TrafficReport

from helpers import buy, event, events_df

OCTOBER = ReportWindow.of("2024-10-01", "2024-10-31")


def test_orders_are_missing_or_multiplied_for_a_reason(spark):
    log = [
        buy("tv-55", "ok", 1, value="1,000.5"),
        buy("tv-55", "ok", 1, value="1,000.5"),
        event("purchase", 2, transaction_id="late", value="5"),
        buy("tv-55", "guest", 3, user_id=None),
        buy("tv-55", "free", 4, value=None),
        buy("tv-55,mob-1", "two", 5, value="7"),
        buy("tv-55", "low", 6, value="7"),
        event("purchase", 7, transaction_id="low", value="9", user_id="u2"),
        buy("tv-55", None, 8),
    ]
    events = events_df(spark, log)
    found = {r.transaction_id: (r.order_amount, int(r.reported_revenue), r.status) for r in reconcile_orders(events, OCTOBER).collect()}
    assert found == {
        "ok": (Decimal("1000.50"), 1001, "matched"),
        "late": (Decimal("5.00"), 0, "purchase_only"),
        "guest": (Decimal("1000.00"), 0, "guest"),
        "free": (None, 0, "no_amount"),
        "two": (Decimal("7.00"), 14, "multiplied"),
        "low": (Decimal("9.00"), 7, "amount_differs"),
    }
    report = TrafficReport(events, OCTOBER).total_report.filter("product_division = 'ALL'").collect()
    assert sum(r.revenue for r in report) == sum(x[1] for x in found.values())


def test_a_bad_amount_fails_the_reconciliation(spark):
    with pytest.raises(Exception, match="not a number"):
        reconcile_orders(events_df(spark, [event("purchase", 1, value="n/a")]), OCTOBER).collect()


def test_orders_are_credited_to_touches_of_the_month_before(spark):
    log = [
        event("view_item", 0, day="2024-09-10", cid="sem-1", max_session_id="s0"),
        event("view_item", 0, day="2024-09-20", cid="smp-1", max_session_id="s0"),
        event("view_item", 0, day="2024-09-20", cid="eml-1", max_session_id="s0"),
        buy("tv", "t1", 0, day="2024-10-10"),
        buy("tv", "t2", 1, day="2024-10-10", value="2.5"),
        buy("tv", "t3", 0, day="2024-10-30", value=None),
        buy("tv", "t4", 0, app_instance_id=None),
        buy("tv", "t5", 0, day="2024-10-11", app_instance_id="d2", cid="afl", value="4"),
        event("view_item", 1, day="2024-10-11", app_instance_id="d2", cid="sem"),
    ]
    got = {tuple(r) for r in credit_channels(events_df(spark, log), OCTOBER).collect()}
    assert got == {
        ("Paid Search", 0, 0, 1),
        ("Email - CRM", 2, 1003, 2),
        ("Social (Paid)", 0, 0, 2),
        ("Direct", 2, 1000, 2),
        ("Affiliate", 1, 4, 1),
    }


def test_revised_rules_move_sessions(spark):
    log = [
        event("view_item", 0, cid="smf-1"),
        buy("tv", "t1", 1),
        event("view_item", 0, max_session_id="s2", utm_medium="organic", app_open_user_engagement="0"),
        event("notification_receive", 0, max_session_id="s3"),
        event("view_item", 0, max_session_id=None),
    ]
    events = events_df(spark, log)
    assert {tuple(r) for r in rule_impact(events, OCTOBER).collect()} == {
        ("Other External Campaign", "Social (Free and Owned)", 1, 1, 1),
        ("Direct", "Natural Search", 1, 0, 0),
        ("Direct", "Direct", 1, 0, 0),
    }
    revised = (Rule("Own", (rules.Test(prefix=("smf",)),)), Rule("Rest", (rules.Test(not_null=True),)))
    assert {tuple(r) for r in rule_impact(events, OCTOBER, revised).collect()} == {
        ("Other External Campaign", "Own", 1, 1, 1),
        ("Direct", "Direct", 2, 0, 0),
    }
