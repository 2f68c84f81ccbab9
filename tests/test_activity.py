"""Ordered funnel and rolling active users against brute-force versions."""

import random
from datetime import date, timedelta

from martlet.config import ReportWindow
from martlet.plans import behaviour, funnel

from helpers import event, events_df

OCTOBER = ReportWindow.of("2024-10-01", "2024-10-31")
STEP_EVENTS = ["page_view", "view_item", "add_to_cart", "viewing_cart", "begin_checkout", "purchase"]


def steps_in_order(rows, limit):
    """Steps that a visit's rows (second, steps) reach, by trying every chain."""
    ends = [t for t, steps in rows if 0 in steps]
    reached = [bool(ends)]
    for step in range(1, 6):
        ends = [t for t, steps in rows if step in steps and any(0 <= t - e <= limit for e in ends)]
        reached.append(bool(ends))
    return reached


def test_ordered_funnel_equals_all_chains(spark):
    """Made-up visits with ties, repeated rows and long pauses."""
    draw = random.Random(1)
    log, visits = [], {}
    for i in range(300):
        rows = []
        for _ in range(draw.randrange(1, 14)):
            step, at, engaged = draw.randrange(6), draw.choice((0, 60, 600, 1799, 1800, 1801, 3600, 5400)), draw.random() < 0.6
            rows.append((at, {step, 0} if engaged and step else {0} if engaged else {step} - {0}))
            row = event(STEP_EVENTS[step].upper(), at, max_session_id=f"s{i}", app_open_user_engagement="1" if engaged else "0")
            log += [row] * draw.choice((1, 1, 2))
        visits[f"s{i}"] = steps_in_order(rows, 1800)
    found = funnel.ordered_visit_steps(events_df(spark, log).repartition(4)).collect()
    assert {r.max_session_id: [r[s] for s in funnel.ORDERED_STEPS] for r in found} == visits


def test_ordered_funnel_lists_the_groups_of_the_daily_funnel(spark):
    log = [
        event("purchase", 1, max_session_id=None),
        event("view_item", 5, day="2024-10-03", app_open_user_engagement="0"),
        event("view_item", 5, cid="afl-1"),
        event("add_to_cart", 4),
        event("notification_receive", 1, day="2024-10-04"),
    ]
    found = {tuple(r) for r in funnel.ordered_daily_funnel(events_df(spark, log), OCTOBER).collect()}
    assert found == {
        ("2024-10-02", "Direct", 0, 0, 0, 0, 0, 0),
        ("2024-10-02", "Affiliate", 1, 1, 0, 0, 0, 0),
        ("2024-10-03", "Affiliate", 0, 0, 0, 0, 0, 0),
    }


def test_rolling_users_equal_a_distinct_count_of_each_day(spark):
    draw = random.Random(2)
    start = date(2024, 1, 30)
    seen = {
        (draw.choice(("iOS", "Android", None)), f"d{draw.randrange(12)}", start + timedelta(days=draw.choice((draw.randrange(40), draw.randrange(400)))))
        for _ in range(90)
    }
    log = [event("User_Engagement", day=d.isoformat(), platform=p, app_instance_id=i) for p, i, d in seen] * 2
    log += [event("user_engagement", day="2025-12-01", app_instance_id=None), event("purchase", day="2025-12-01")]
    bad = event("user_engagement")
    bad["event_date"] = "2024-13-01"
    last = max(d for *_, d in seen)
    expected = set()
    for platform in ("iOS", "Android", None):
        for day in (start + timedelta(days=i) for i in range((last - start).days + 1)):
            counts = [
                len({i for p, i, d in seen if p == platform and 0 <= (day - d).days < span}) for span in (1, 7, 28)
            ]
            if counts[-1]:
                expected.add((day.isoformat(), platform, *counts))
    found = behaviour.rolling_active_users(events_df(spark, [*log, bad])).collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected
