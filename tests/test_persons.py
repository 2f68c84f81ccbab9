"""Persons and visit lengths against brute-force versions, on small made-up logs."""

import random
from datetime import date

from martlet.plans import persons

from helpers import event, events_df


def rows(df):
    return {tuple(r) for r in df.collect()}


def plain_persons(pairs, most):
    accounts = {}
    for device, account in pairs:
        accounts.setdefault(device, set()).update([account] if account and account.strip() else [])
    group = {d: {d} for d in accounts}
    personal = [d for d, of in accounts.items() if len(of) <= most]
    for a in personal:
        for b in personal:
            if accounts[a] & accounts[b] and group[a] is not group[b]:
                group[a] |= group[b]
                for d in group[b]:
                    group[d] = group[a]
    return {(d, min(of)) for d, of in group.items()}


def test_persons_equal_brute_force(spark):
    draw = random.Random(4)
    pairs = [(f"d{draw.randrange(150)}", f"u{draw.randrange(130)}") for _ in range(170)]
    pairs += [(f"chain{i:02}", f"link{j}") for i in range(40) for j in (i, i + 1)]
    pairs += [("handset", f"u{i}") for i in range(11)] + [("ten", f"x{i}") for i in range(10)] + [("x", "x3")]
    pairs += [("alone", None), ("blank1", " \t"), ("blank2", " \t"), ("empty1", ""), ("empty2", "")]
    log = [event("x", app_instance_id=d, user_id=u) for d, u in pairs] + [event("x", app_instance_id=None)]
    assert rows(persons.device_persons(events_df(spark, log * 2))) == plain_persons(pairs, 10)


def test_a_known_customer_on_a_new_device_returns(spark):
    log = [
        event("purchase", day="2023-02-28", app_instance_id="old", platform="iOS"),
        event("PURCHASE", day="2024-02-29", app_instance_id="new"),
        event("purchase", day="2024-02-29", app_instance_id="new", currentmode="b2b"),
        event("purchase", day="2024-02-29", app_instance_id="other", user_id="u2"),
        event("purchase", day="2026-03-01", app_instance_id="old", platform=None),
    ]
    assert rows(persons.person_buyers(events_df(spark, log * 2))) == {
        ("2023-02-28", "iOS", "B2C", 1, 0),
        ("2024-02-29", "Android", "B2C", 1, 1),
        ("2024-02-29", "Android", "SMB", 0, 1),
        ("2026-03-01", None, "B2C", 1, 0),
    }
