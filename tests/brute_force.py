"""Counts of the report worked out one by one from its fact rows.

The report aggregates facts to one row for each visit and device and takes all its
counts from flags there.  Here every count is a set of ids instead.
"""

from __future__ import annotations

from collections import defaultdict

ORDERS = {"purchase", "ecommerce_purchase"}
#: For each count: whose ids it counts, and which fact rows qualify.
COUNTS = {
    "shopper_visit": ("session", lambda r: r.engagement == "1"),
    "bounce": ("session", lambda r: r.engagement == "0"),
    "pdp_visit": ("session", lambda r: r.lname in {"view_item", "pdp_detail_view"} or r.lwv == "pageview_home"),
    "add_to_cart_visit": ("session", lambda r: r.lname in {"add_to_cart", "add_to_cart_click"}),
    "cart_page_visit": ("session", lambda r: r.lname == "viewing_cart" and r.atc_time is not None and r.ts >= r.atc_time),
    "order_visit": ("session", lambda r: r.lname in ORDERS),
    "orders": ("order_id", lambda r: r.lname in ORDERS),
    "app_install": (
        "device",
        lambda r: r.lname in {"first_open", "app_open_first_time", "install_referrer", "install_referrer_new"},
    ),
    "app_uninstall": ("device", lambda r: r.lname == "app_remove"),
    "adobe_app_total_unique_visitor": ("device", lambda r: r.engagement == "1"),
    "adobe_app_active_user": ("device", lambda r: r.lname == "user_engagement"),
    "adobe_app_new_active_user": ("device", lambda r: r.lname == "user_engagement" and r.first_open),
    "adobe_app_login_unique_visitor": ("device", lambda r: r.engagement == "1" and r.login_status == "LOGIN"),
    "adobe_app_ordered_unique_visitor": ("device", lambda r: r.lname in ORDERS),
    "adobe_app_login_ordered_visitor": ("device", lambda r: r.lname in ORDERS and r.login_status == "LOGIN"),
}


def counts(facts) -> dict[tuple, dict[str, int]]:
    """For each (date, business type, platform, division or ALL), all COUNTS."""
    ids = defaultdict(lambda: {name: set() for name in COUNTS})
    for row in facts:
        for division in (row.product_division, "ALL"):
            cell = ids[row.event_date, row.biz_type, row.platform, division]
            for name, (entity, qualifies) in COUNTS.items():
                if qualifies(row) and row[entity] is not None:
                    cell[name].add(row[entity])
    return {key: {name: len(x) for name, x in cell.items()} for key, cell in ids.items()}


def assert_counts(report) -> None:
    """The daily rollup of a report equals the counts from its fact rows."""
    keys = ("event_date_local", "biz_type", "platform", "product_division")
    rows = report.daily_division_rollup.collect()
    got = {tuple(r[k] for k in keys): {name: r[name] for name in COUNTS} for r in rows}
    assert len(got) == len(rows)
    assert got == counts(report.fact.rows.collect())
