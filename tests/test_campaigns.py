"""Reports on what channels bring in, on small made-up logs."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from martlet.config import ReportWindow
from martlet.plans.campaigns import channel_removal_effect, install_cohort_value

from helpers import buy, event, events_df

OCTOBER = ReportWindow.of("2024-10-01", "2024-10-31")
CHANNELS = {"sem-1": "Paid Search", "eml-1": "Email - CRM", "afl": "Affiliate", "dis-1": "Display"}


def test_new_users_are_worth_their_orders_of_the_month_after(spark):
    log = [
        event("First_Open", 5, max_session_id="s1"),
        event("first_open", 5, max_session_id="s0"),
        event("first_open", 0, day="2024-10-03", max_session_id="s9"),
        event("notification_open", 9, day="2024-12-02", max_session_id="s0", cid="sem-1"),
        event("view_item", 0, max_session_id="s1", cid="eml-1"),
        buy("tv", "before", 0, day="2024-10-01"),
        buy("tv", "same-day", 0, value="1.5"),
        buy("tv", "same-day", 0, value="1.5"),
        buy("tv", "last-day", 0, day="2024-11-01", value=None),
        buy("tv", "too-late", 0, day="2024-11-02"),
        event("install_referrer", 0, app_instance_id="d2", max_session_id=None, cid="sem-1"),
        event("first_open", 0, app_instance_id="d3", max_session_id="s3"),
        buy("tv", "third", 0, app_instance_id="d3", value="7"),
        event("first_open", 0, day="2024-11-05", app_instance_id="d4", max_session_id="s4", cid="afl"),
        event("first_open", 0, event_date="2024-13-05", app_instance_id="d5"),
        event("first_open", 0, app_instance_id=None),
        buy("tv", "nobody", 0, app_instance_id=None),
        buy("tv", "not-installed", 0, app_instance_id="d6"),
    ]
    found = {tuple(r) for r in install_cohort_value(events_df(spark, log)).collect()}
    assert found == {("2024-10", "Paid Search", 1, 1, 2, 2), ("2024-10", "Direct", 2, 1, 1, 7), ("2024-11", "Affiliate", 1, 0, 0, 0)}
    assert install_cohort_value(events_df(spark, [])).collect() == []


def chance_of_order(paths, removed=None):
    """Exact chance that a walk with the shares of these paths ends in an order, by elimination."""
    moves = Counter(move for path in paths for move in zip(path, path[1:]))
    states = sorted({a for a, _ in moves})
    share = {a: {b: Fraction(n, sum(m for (x, _), m in moves.items() if x == a)) for (x, b), n in moves.items() if x == a} for a in states}
    if removed:
        share[removed] = {"lost": Fraction(1)}
    for gone in [s for s in states if s != "start"]:
        onward = share.pop(gone)
        stay = onward.pop(gone, 0)
        for row in share.values():
            weight = row.pop(gone, 0) / (1 - stay)
            for b, p in onward.items():
                row[b] = row.get(b, 0) + weight * p
    return share["start"].get("order", Fraction(0)) / (1 - share["start"].get("start", 0))


def test_removal_effect_equals_walks_over_all_paths(spark):
    rng = random.Random(3)
    log, paths, orders = [], [], 0
    for device in range(40):
        path = ["start"]
        second = 0
        for _ in range(rng.randrange(1, 12)):
            second += rng.choice([1, 1800, 90000])
            if rng.random() < 0.3:
                # A touch at the moment of an order comes before it.
                if rng.random() < 0.5:
                    log.append(event("view_item", second, app_instance_id=f"d{device}", cid="dis-1"))
                    path.append("Display")
                log += [buy("tv", f"t{orders}", second, app_instance_id=f"d{device}")] * 2
                orders += 1
                paths.append([*(path if len(path) > 1 else ["start", "Direct"]), "order"])
                path = ["start"]
            else:
                cid = rng.choice(list(CHANNELS))
                log += [event("view_item", second, app_instance_id=f"d{device}", cid=cid)] * 2
                path.append(CHANNELS[cid])
        if len(path) > 1:
            paths.append([*path, "lost"])
    log += [buy("tv", "nobody", 0, app_instance_id=None), event("view_item", 0, day="2024-11-01", cid="psh")]
    paths.append(["start", "Direct", "order"])

    found = {r.channel_group3: r for r in channel_removal_effect(events_df(spark, log), OCTOBER).collect()}
    labels = {x for path in paths for x in path[1:-1]}
    effects = {x: 1 - chance_of_order(paths, x) / chance_of_order(paths) for x in labels}
    assert {x: r.removal_effect for x, r in found.items()} == pytest.approx({x: float(e) for x, e in effects.items()})
    credit = {x: float((orders + 1) * e / sum(effects.values())) for x, e in effects.items()}
    assert {x: r.credited_orders for x, r in found.items()} == pytest.approx(credit)


def test_removal_effect_without_orders_or_rows(spark):
    log = [event("view_item", 0, cid="sem-1"), event("view_item", 1, cid="sem-1")]
    assert [tuple(r) for r in channel_removal_effect(events_df(spark, log), OCTOBER).collect()] == [("Paid Search", 0.0, 0.0)]
    assert channel_removal_effect(events_df(spark, []), OCTOBER).collect() == []
