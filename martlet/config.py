"""Report configuration: the reporting window and the optional corrections.

The default behaviour of every operator follows the report's standard definitions,
including several effects that look unintended (revenue multiplied by joins,
durations in tenths of seconds, shadowed channel rules, ...).  Each of those can
be switched off with a named flag on :class:`MartOptions`.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, fields, replace
from datetime import date, timedelta

# Country code stamped on every report row.
DEFAULT_COUNTRY = "COUNTRY_A"

# Notification noise removed before reporting (exact, case-sensitive names).
NOISE_EVENT_NAMES = ("notification_receive", "fcm_notification_receive", "notification_dismiss")

# Lower-cased event names used by the metrics.
PURCHASE_EVENTS = ("purchase", "ecommerce_purchase")
INSTALL_EVENTS = ("first_open", "app_open_first_time", "install_referrer_new", "install_referrer")
UNINSTALL_EVENTS = ("app_remove",)
PDP_EVENTS = ("view_item", "pdp_detail_view")
PDP_WEBVIEW = "pageview_home"
ADD_TO_CART_EVENTS = ("add_to_cart", "add_to_cart_click")
CART_PAGE_EVENT = "viewing_cart"
CART_ATTRIBUTED_EVENTS = ("viewing_cart", "viewing_checkout")
CHECKOUT_EVENTS = (
    "viewing_checkout",
    "checkout_progress",
    "cart_shipping_info",
    "pay_now",
    "begin_checkout",
    "add_shipping_info",
    "checkout_started_order_details",
)
ACTIVE_EVENT = "user_engagement"
SESSION_OPEN_EVENTS = ("session_start", "app_open")
FIRST_OPEN_PATTERN = "first_open|app_open_first_time"

# Exact (case-sensitive) names of order rows used for revenue and history.
ORDER_EVENT = "ecommerce_purchase"
HISTORY_EVENTS = ("purchase", "ecommerce_purchase")


def minus_years(d: date, years: int) -> date:
    """Same calendar day `years` earlier; 29 February becomes 28 February."""
    y = d.year - years
    return date(y, d.month, min(d.day, calendar.monthrange(y, d.month)[1]))


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive range of event dates a report is computed over."""

    start: date
    end: date
    window_id: int | None = None

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"window ends before it starts: {self.start} > {self.end}")

    @classmethod
    def of(cls, start: str | date, end: str | date | None = None, window_id: int | None = None) -> ReportWindow:
        s = date.fromisoformat(start) if isinstance(start, str) else start
        e = s if end is None else (date.fromisoformat(end) if isinstance(end, str) else end)
        return cls(s, e, window_id)

    def lookback(self, years: int = 2) -> tuple[date, date]:
        """Purchase-history range: `years` before the start up to the day before the end."""
        return minus_years(self.start, years), self.end - timedelta(days=1)

    def days(self) -> list[date]:
        return [self.start + timedelta(days=i) for i in range((self.end - self.start).days + 1)]


# The mart's default window: one day.
DEFAULT_WINDOW = ReportWindow.of("2024-10-02")


@dataclass(frozen=True)
class MartOptions:
    """Switches for the corrections of the report's standard definitions.

    All default to False, which keeps the standard figures.

    dedup_revenue          count each order's amount once per report cell instead of once
                           per joined copy (cart rows, history days, item divisions).
    guest_orders           orders are the events' own transaction ids, whatever the account,
                           and `purchase` rows count too; each order's amount once.
    exclusive_buyers       a buying device is either new or returning, never both.
    session_seconds        time spent in seconds, averaged once per session.
    utm_fallback           sessions without a campaign id fall back to traffic-source rules;
                           the social and vanity prefixes can fire.
    resolved_cart_segment  cart rows carry the session's resolved business type.
    own_item_list          items come only from the list that belongs to the event type.
    iso_week_year          week keys use the ISO week-numbering year.
    """

    dedup_revenue: bool = False
    guest_orders: bool = False
    exclusive_buyers: bool = False
    session_seconds: bool = False
    utm_fallback: bool = False
    resolved_cart_segment: bool = False
    own_item_list: bool = False
    iso_week_year: bool = False
    country: str = DEFAULT_COUNTRY
    lookback_years: int = 2

    @classmethod
    def corrected(cls) -> MartOptions:
        """Every correction switched on."""
        flags = {f.name: True for f in fields(cls) if f.type in ("bool", bool)}
        return cls(**flags)

    def with_(self, **changes) -> MartOptions:
        return replace(self, **changes)
