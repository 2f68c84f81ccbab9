"""Device and product reports on small made-up logs."""

from martlet.config import ReportWindow
from martlet.plans import behaviour

from helpers import buy, event, events_df, micros

OCTOBER = ReportWindow.of("2024-10-01", "2024-10-31")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_missing_tags_count_each_distinct_row_once(spark):
    log = [
        event("Add_To_Cart", 1, item_id=" \t", user_id=None),
        event("add_to_cart", 1, item_id="tv", platform=None),
        event("add_to_cart", 1, item_id="tv", platform=None),
        event("purchase", 2, line_items="tv", value="", max_session_id=None),
        event(None, 3),
    ]
    assert rows(behaviour.tagging_coverage(events_df(spark, log))) == {
        ("2024-10-02", "add_to_cart", 2, 0, 0, 1, 1, 0, 0),
        ("2024-10-02", "purchase", 1, 0, 1, 0, 0, 1, 1),
        ("2024-10-02", None, 1, 0, 0, 0, 0, 0, 0),
    }


def test_retention_starts_with_the_first_install(spark):
    log = [
        event("first_open", 0, day="2024-10-02"),
        event("FIRST_OPEN", 0, day="2024-10-09"),
        event("user_engagement", 1, day="2024-10-01"),
        event("user_engagement", 1, day="2024-10-05"),
        event("user_engagement", 2, day="2024-10-05"),
        event("install_referrer", 0, day="2024-10-02", app_instance_id="d2"),
        event("user_engagement", 0, day="2024-10-02", app_instance_id="d3"),
    ]
    assert rows(behaviour.install_retention(events_df(spark, log))) == {("2024-10-02", 0, 2, 0), ("2024-10-02", 3, 2, 1)}


def test_carts_are_abandoned_until_the_item_is_bought(spark):
    log = [
        event("add_to_cart", 1, item_id="TV-1, tv-2,,tv-3"),
        event("add_to_cart_click", 5, line_item_id=" tv-2\n", user_id=None),
        buy("tv-1", "t1", 9, day="2024-12-01"),
        buy("tv-2", "t2", 3),
        buy("tv-3", "t3", 3, app_instance_id="d2"),
        event("add_to_cart", 1, day="2024-11-02", item_id="late"),
    ]
    at = {i: micros(event("x", i)["max_event_time_est"]) + 5 * 3600 * 10**6 for i in (1, 5)}
    assert rows(behaviour.abandoned_carts(events_df(spark, log), OCTOBER)) == {
        ("d1", "tv-2", at[5], None),
        ("d1", "tv-3", at[1], "u1"),
    }


def test_product_funnel_counts_visits(spark):
    log = [
        event("view_item", 1, item_id="TV, tv ,x"),
        event("view_item", 2, item_id="tv", max_session_id="s2"),
        event("add_to_cart_click", 3, line_item_id="tv"),
        buy("y", "t1", 4, max_session_id=None),
        event("carousel_item_view", 5, item_id="z"),
    ]
    assert rows(behaviour.product_funnel(events_df(spark, log), OCTOBER)) == {
        ("2024-10-02", "tv", 2, 1, 0),
        ("2024-10-02", "x", 1, 0, 0),
        ("2024-10-02", "y", 0, 0, 0),
    }


def test_buyers_return_within_two_years(spark):
    log = [
        buy("tv", "t0", 0, day="2022-10-01"),
        buy("tv", "t1", 0, day="2024-10-02"),
        buy("tv", "t2", 0, day="2024-10-03"),
        buy("tv", "t3", 0, day="2024-10-03"),
        buy(None, "t4", 0, day="2024-10-02", app_instance_id="d2"),
        buy("tv", "t5", 0, day="2024-10-03", app_instance_id="d2"),
        buy("tv", "t6", 0, day="2024-10-02", app_instance_id="d3", platform=None),
        buy("tv", "t7", 0, day="2024-10-03", app_instance_id="d3", platform=None),
    ]
    assert rows(behaviour.buyer_history(events_df(spark, log))) == {
        ("2022-10-01", "Android", "B2C", 1, 0),
        ("2024-10-02", "Android", "B2C", 2, 0),
        ("2024-10-03", "Android", "B2C", 1, 1),
        ("2024-10-02", None, "B2C", 1, 0),
        ("2024-10-03", None, "B2C", 1, 0),
    }
