"""The event fact of one or more reporting windows, built for scale.

By the report's definitions every event is joined to its session's first-add-to-cart
rows and to every purchase day of its device, and revenue and durations are
summed and averaged over the joined copies.  Heavy buyers multiply into hundreds of copies.  Here the
copies are never produced:

* cart rows: cart and checkout page views take one row per matching cart row
  (at most one per division); every other event keeps one row and carries a
  multiplicity `mult` = max(1, matching cart rows);
* history days: joined only after the fact is aggregated to the entity cube
  (one row per report cell, session and device), as an array of purchase days
  bounded by the lookback length; the fan-out becomes a factor max(1, days).

Distinct counts cover three entities only (session, device, order).  Instead of
one `count(distinct ...)` per metric, which Spark expands into one copy of every
row per metric, the fact is aggregated once per (cell, session, device) with one
boolean `max` per condition, and the counts are taken from that much smaller
table.  Every step is a built-in expression, aggregation or equi-join; sides that
are small at run time become broadcast joins through adaptive execution, and
skewed keys (a shared test handset, NULL sessions) are split by its skew-join
handling or absorbed by map-side partial aggregation.

Rows are dealt once, by session and date; carts, distinct events and the entity cube
are found where the rows then are.  What concerns few rows (orders, repeated
purchases, events that share their items) is joined to these rows only, before that.

Several windows are computed in one pass: a narrowed row is repeated for each window
that holds its day, and every key contains the window, so none sees another's days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import (
    ACTIVE_EVENT,
    ADD_TO_CART_EVENTS,
    CART_ATTRIBUTED_EVENTS,
    CART_PAGE_EVENT,
    CHECKOUT_EVENTS,
    DEFAULT_WINDOW,
    FIRST_OPEN_PATTERN,
    INSTALL_EVENTS,
    ORDER_EVENT,
    PDP_EVENTS,
    PDP_WEBVIEW,
    PURCHASE_EVENTS,
    SESSION_OPEN_EVENTS,
    UNINSTALL_EVENTS,
    MartOptions,
    ReportWindow,
)
from martlet.functions.amounts import order_amount
from martlet.functions.daysets import count_days, day_bits, words_of
from martlet.functions.rules import DEFAULT_CHANNEL, DEFAULT_DIVISION, DIVISIONS, biz_type_of, channel_of, division_of, login_signal
from martlet.operators.cleaning import is_noise
from martlet.operators.commerce import history_rows
from martlet.operators.items import is_item_row, item_array
from martlet.operators.segments import resolved_biz_types
from martlet.schema import EVENT_COLUMNS
from martlet.sources.events import date_ranges, event_day

# Report grain: window, date, business type (resolved) and platform; the country is constant.
GRAIN = ("window_id", "event_date", "biz_type", "platform")
CUBE_KEY = GRAIN + ("product_division", "channel_group3", "session", "device", "order_id")

#: Rows are dealt by these; `spread` parts the rows that have no session.
DEALT = ("window_id", "session", "event_date", "spread")
#: What tells events apart when items are matched to them.
EVENT = ("window_id", "ts", "lname", "device")
#: Events that may share items are told from others by 2^_SLOT_BITS longs of 64 bits.
_SLOT_BITS = 18

SESSION_FLAGS = ("shopper", "bounce", "pdp", "atc", "cart", "checkout", "order")
DEVICE_FLAGS = (
    "install",
    "uninstall",
    "shopper",
    "active",
    "new_active",
    "login_shopper",
    "order",
    "login_order",
    "new_buyer",
    "returning_buyer",
)


def _any(pred: Column) -> Column:
    """Aggregate: whether any row satisfies `pred` (NULL counts as false)."""
    return F.max(F.coalesce(pred, F.lit(False)))


def _touch(prefix: str = "") -> Column:
    """Sortable struct whose minimum is the first campaign touch (NULLs last)."""
    parts = []
    for c in ("est", "cid", "utm_source", "utm_medium"):
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def _division_bits(items: Column) -> Column:
    """The divisions of some items, a bit for each; 0 without items."""
    names = F.transform(items, division_of)
    bits = [F.when(F.array_contains(names, d), F.lit(1 << i)).otherwise(0) for i, d in enumerate(DIVISIONS)]
    return sum(bits[1:], bits[0])


def _divisions(bits: Column) -> Column:
    """The names of these divisions; the default one if there are none."""
    names = [F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, F.lit(d)) for i, d in enumerate(DIVISIONS)]
    return F.when(bits == 0, F.array(F.lit(DEFAULT_DIVISION))).otherwise(F.array_compact(F.array(*names)))


def _id(window: ReportWindow) -> Column:
    """Key of a window; a single range of dates needs no id of its own."""
    return F.lit(window.window_id or 0).cast("bigint")


class EventFact:
    """Fact rows and entity cube of one window, or of several with different ids.

    `events` is the whole event log (any dates); the windows and the purchase
    lookback are cut from it here, so date filters reach the scan.  With
    `purchase_days`, a table of them by `event_day`, the log is read for the windows
    only.  `daily` takes any number of windows of one day each, told apart by their
    date alone.
    """

    def __init__(
        self,
        events: DataFrame,
        window: ReportWindow | Sequence[ReportWindow] = DEFAULT_WINDOW,
        options: MartOptions | None = None,
        purchase_days: DataFrame | None = None,
        with_history: bool = True,
        daily: bool = False,
    ) -> None:
        self.events = events
        self.windows = [window] if isinstance(window, ReportWindow) else list(window)
        self.options = options or MartOptions()
        self.purchase_days = purchase_days
        self.with_history = with_history
        self.daily = daily

    # ------------------------------------------------------------------ rows
    @cached_property
    def window_rows(self) -> DataFrame:
        return date_ranges(self.events, [(w.start, w.end) for w in self.windows]).select(*EVENT_COLUMNS)

    @cached_property
    def lookbacks(self) -> list[tuple[date, date]]:
        """The days whose purchases make a buyer a returning one, for each window."""
        return [w.lookback(self.options.lookback_years) for w in self.windows]

    @cached_property
    def base(self) -> DataFrame:
        """Window rows narrowed to what the report reads, with per-row signals.

        The parameter bag (the widest column) is read once here and dropped.
        Amounts are read here too, so that a bad one fails the report whether or
        not its row has an order id.
        """
        lname, lwv = F.lower("event_name"), F.lower("webview_event_name")
        identified = [F.col(c).isNotNull() for c in ("max_event_timestamp_micros", "event_name", "app_instance_id")]
        has_items = is_item_row(lname, lwv) & identified[0] & identified[1] & identified[2]
        ordered = F.col("event_name") == ORDER_EVENT
        if self.options.guest_orders:
            ordered = lname.isin(*PURCHASE_EVENTS)
        rows = self.window_rows.select(
            event_day("event_date").alias("day"),
            "event_date",
            F.col("max_event_timestamp_micros").alias("ts"),
            F.col("min_event_timestamp_micros").alias("min_ts"),
            F.col("max_event_time_est").alias("est"),
            F.col("app_instance_id").alias("device"),
            "user_id",
            F.col("max_session_id").alias("session"),
            "platform",
            F.col("app_open_user_engagement").alias("engagement"),
            "cid",
            "utm_source",
            "utm_medium",
            "transaction_id",
            F.when(ordered, order_amount(F.col("value"))).alias("amount"),
            "max_session_start_time",
            "max_session_end_time",
            lname.alias("lname"),
            lwv.alias("lwv"),
            F.when(has_items, _division_bits(item_array(lname, lwv, self.options.own_item_list))).otherwise(0).alias("divisions"),
            (F.col("event_name") == ORDER_EVENT).alias("order_row"),
            is_noise().alias("noise"),
            login_signal(lname, F.col("acct_type"), F.col("max_event_params")).alias("login0"),
            biz_type_of(
                F.col("currentmode"), F.col("store_id"), F.col("cid"), F.col("utm_campaign"), F.col("max_event_params")
            ).alias("biz0"),
        )
        if self.daily:
            return rows.withColumn("window_id", F.unix_date("day").cast("bigint")).drop("day")
        ids = [F.when(F.col("day").between(F.lit(w.start), F.lit(w.end)), _id(w)) for w in self.windows]
        return rows.select("*", F.explode(F.array(*ids)).alias("window_id")).filter("window_id is not null").drop("day")

    # --------------------------------------------------------- session level
    @cached_property
    def logged_in_sessions(self) -> DataFrame:
        """Sessions with a row of a device that shows a login anywhere in the window.

        Two hops over the (session, device) pairs, which are far fewer than rows.
        """
        kept = self.base.filter(~F.col("noise"))
        pairs = kept.groupBy("window_id", "session", "device").agg(F.max("login0").alias("login0"))
        devices = (
            pairs.filter(F.col("device").isNotNull())
            .groupBy("window_id", "device")
            .agg(F.max("login0").alias("dev_login"))
            .filter(F.col("dev_login"))
            .select("window_id", "device")
        )
        return (
            pairs.filter(F.col("session").isNotNull())
            .join(devices, ["window_id", "device"])
            .select(F.col("window_id").alias("_lw"), F.col("session").alias("_ls"))
            .distinct()
        )

    @cached_property
    def session_days(self) -> DataFrame:
        """One row per (session, date) with every session-level attribute.

        NULL sessions keep one row per date (they share the first-open flag of the
        date) but never receive session attributes: NULL keys never match.
        """
        b = self.base
        kept = ~F.col("noise")
        sd = b.groupBy("window_id", "session", "event_date").agg(
            F.min(F.when(F.col("cid").isNotNull(), _touch())).alias("touch"),
            F.min(F.when(F.col("utm_medium").isNotNull(), F.struct("est", "utm_medium"))).alias("medium_touch"),
            _any(kept & (F.col("biz0") == "SMB")).alias("smb"),
            _any(kept & (F.col("biz0") == "EPP")).alias("epp"),
            _any(kept & F.col("lname").isin(*SESSION_OPEN_EVENTS) & (F.col("ts") == F.col("min_ts"))).alias("timed"),
            _any(kept & F.col("lname").rlike(FIRST_OPEN_PATTERN)).alias("first_open"),
        )
        sessions = (
            sd.filter(F.col("session").isNotNull())
            .groupBy("window_id", "session")
            .agg(
                F.min("touch").alias("touch"),
                F.min("medium_touch").alias("medium_touch"),
                F.max("smb").alias("smb"),
                F.max("epp").alias("epp"),
                F.max("timed").alias("timed"),
            )
        )
        ruled = channel_of(
            {"cid": F.col("touch.cid"), "utm_source": F.col("touch.utm_source"), "utm_medium": F.col("touch.utm_medium")},
            promote_social_vanity=self.options.utm_fallback,
        )
        if self.options.utm_fallback:
            fallback = F.when(F.col("medium_touch.utm_medium").startswith("organic"), F.lit("Natural Search"))
            channel = F.when(F.col("touch").isNotNull(), ruled).otherwise(F.coalesce(fallback, F.lit(DEFAULT_CHANNEL)))
        else:
            channel = F.when(F.col("touch").isNotNull(), ruled)
        sessions = sessions.select(
            F.col("window_id").alias("_w"),
            F.col("session").alias("_s"),
            channel.alias("_channel"),
            F.col("smb").alias("_smb"),
            F.col("epp").alias("_epp"),
            F.col("timed").alias("_timed"),
        )
        joined = sd.join(
            sessions, (sd["window_id"] == sessions["_w"]) & (sd["session"] == sessions["_s"]), "left"
        ).join(
            self.logged_in_sessions, (F.col("window_id") == F.col("_lw")) & (F.col("session") == F.col("_ls")), "left"
        )
        return joined.select(
            F.col("window_id").alias("_sd_window"),
            F.col("session").alias("_sd_session"),
            F.col("event_date").alias("_sd_date"),
            F.coalesce("_channel", F.lit(DEFAULT_CHANNEL)).alias("channel_group3"),
            F.coalesce("_smb", F.lit(False)).alias("s_smb"),
            F.coalesce("_epp", F.lit(False)).alias("s_epp"),
            F.coalesce("_timed", F.lit(False)).alias("timed"),
            F.col("first_open"),
            F.when(F.col("_ls").isNotNull(), "LOGIN").otherwise("LOGOUT").alias("login_status"),
        )

    # ------------------------------------------------------------- orders
    @cached_property
    def order_amounts(self) -> DataFrame:
        """Orders as the events will be matched to them.

        Default: exact `ecommerce_purchase` rows per transaction id, greatest
        account and greatest amount, matched on id and account.  With
        `guest_orders`: both purchase names per transaction id, matched on id only.
        """
        b = self.base
        if self.options.guest_orders:
            src = b.filter(F.col("lname").isin(*PURCHASE_EVENTS) & F.col("transaction_id").isNotNull())
            return src.groupBy(F.col("window_id").alias("_t_window"), F.col("transaction_id").alias("_t_id")).agg(
                F.max("amount").alias("revenue")
            )
        src = b.filter(F.col("order_row"))
        return (
            src.groupBy(F.col("window_id").alias("_t_window"), F.col("transaction_id").alias("_t_id"))
            .agg(F.max("user_id").alias("_t_user"), F.max("amount").alias("revenue"))
            .filter(F.col("_t_id").isNotNull() & F.col("_t_user").isNotNull())
        )

    # ------------------------------------------------------------- items
    @cached_property
    def unlike(self) -> DataFrame:
        """Bits of the events that have rows with different divisions.

        An event has the divisions of all its rows, notifications included, but its
        rows rarely differ.  Only hashes are shuffled to find those that do; others
        with the same bit are taken for them, which costs time but changes nothing.
        """
        code = F.xxhash64(*EVENT)
        mixed = (
            self.base.filter(F.col("device").isNotNull() & F.col("lname").isNotNull() & F.col("ts").isNotNull())
            .groupBy(code.alias("code"))
            .agg(F.min("divisions").alias("least"), F.max("divisions").alias("most"))
            .filter("least != most")
        )
        return mixed.groupBy(F.shiftrightunsigned("code", 64 - _SLOT_BITS).alias("_slot")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("_bits")
        )

    @cached_property
    def marked(self) -> DataFrame:
        """Window rows with `shared`: whether other rows may add to their divisions."""
        rows = self.base.withColumn("_code", F.xxhash64(*EVENT))
        bit = F.expr("shiftleft(1L, cast(_code & 63 as int))")
        slot = F.shiftrightunsigned("_code", 64 - _SLOT_BITS)
        rows = rows.join(F.broadcast(self.unlike), slot == F.col("_slot"), "left")
        shared = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
        return rows.withColumn("shared", shared).drop("_code", "_slot", "_bits")

    # ------------------------------------------------------------ history
    @cached_property
    def history(self) -> DataFrame:
        """Purchase days per (device, history business type, platform) over the lookback,
        as bits (see `daysets`): one row per key, whatever the number of purchases.
        With several windows it spans all their lookbacks; each counts its own days.
        """
        if self.purchase_days is not None:
            h = date_ranges(self.purchase_days, self.lookbacks)
        else:
            h = history_rows(date_ranges(self.events, self.lookbacks))
        day = event_day("event_date")
        return (
            h.filter(F.col("app_instance_id").isNotNull() & F.col("platform").isNotNull())
            .groupBy(
                F.col("app_instance_id").alias("_h_device"),
                F.col("biz_type").alias("_h_biz"),
                F.col("platform").alias("_h_platform"),
            )
            .agg(F.count("*").alias("purchases"), *[day_bits(day, w).alias(f"days_{w}") for w in words_of(self.lookbacks)])
        )

    # ---------------------------------------------------------- fact rows
    def _with_session(self, rows: DataFrame) -> DataFrame:
        """Rows with the attributes of their session and both business types.

        Rows without a session only share the first-open flag of their date.
        """
        sd = self.session_days
        opened = sd.filter(F.col("_sd_session").isNull() & F.col("first_open"))
        opened = opened.select(F.col("_sd_window").alias("_o_window"), F.col("_sd_date").alias("_o_date"))
        sd = sd.filter(F.col("_sd_session").isNotNull()).withColumn("_sd_spread", F.lit(0).cast("long"))
        same = [F.col(k) == F.col(c) for k, c in zip(DEALT, ("_sd_window", "_sd_session", "_sd_date", "_sd_spread"), strict=True)]
        pass1, pass2 = resolved_biz_types(F.col("s_smb"), F.col("s_epp"), F.col("biz0"))
        no_session = F.col("session").isNull() & F.col("_o_date").isNotNull()
        return (
            rows.join(sd, same, "left")
            .join(F.broadcast(opened), (F.col("window_id") == F.col("_o_window")) & (F.col("event_date") == F.col("_o_date")), "left")
            .withColumns({
                "biz_pass1": pass1,
                "biz_type": pass2,
                "channel_group3": F.coalesce("channel_group3", F.lit(DEFAULT_CHANNEL)),
                "login_status": F.coalesce("login_status", F.lit("LOGOUT")),
                "timed": F.coalesce("timed", F.lit(False)),
                "first_open": F.coalesce("first_open", no_session),
            })
        )

    @cached_property
    def matched(self) -> DataFrame:
        """Kept rows with their divisions, order and number of equal purchases.

        Most rows have no order and share no items: they pass as they are.
        """
        purchase = F.coalesce(F.col("lname").isin(*PURCHASE_EVENTS), F.lit(False))
        spread = F.when(F.col("session").isNull(), F.xxhash64("device", F.when(F.col("device").isNull(), F.col("ts"))))
        kept = self.marked.filter(~F.col("noise")).withColumn("spread", F.coalesce(spread, F.lit(0).cast("long")))
        concerned = F.col("shared") | purchase | F.col("transaction_id").isNotNull()

        items = self.marked.filter(F.col("shared") & (F.col("divisions") != 0)).groupBy(*[F.col(k).alias(f"_i_{k}") for k in EVENT])
        items = items.agg(F.bit_or("divisions").alias("_i_divisions"))
        few = kept.filter(concerned).join(items, [F.col(k) == F.col(f"_i_{k}") for k in EVENT], "left")
        few = few.withColumn("divisions", F.coalesce("_i_divisions", "divisions"))

        orders = self.order_amounts
        same_order = (F.col("window_id") == F.col("_t_window")) & (F.col("transaction_id") == F.col("_t_id"))
        if self.options.guest_orders:
            order_id = F.when(purchase, F.col("transaction_id"))
        else:
            same_order &= F.col("user_id") == F.col("_t_user")
            order_id = F.col("_t_id")
        few = few.join(orders, same_order, "left").withColumn("order_id", order_id)

        columns = [
            *DEALT, "ts", "min_ts", "platform", "lname", "lwv", "device", "engagement", "biz0", "divisions",
            "max_session_start_time", "max_session_end_time", "revenue", "order_id",
        ]
        bought = few.filter(purchase).select(*columns)
        one = F.explode(F.filter(F.array(*[F.lit(1 << i) for i in range(len(DIVISIONS))]), lambda x: x.bitwiseAND(F.col("all")) != 0))
        default = F.lit(1 << DIVISIONS.index(DEFAULT_DIVISION))
        bought = bought.withColumn("all", F.when(F.col("divisions") == 0, default).otherwise(F.col("divisions")))
        bought = self._with_session(bought.withColumn("divisions", one).drop("all"))
        key = ("window_id", "event_date", "device", "biz_pass1", "platform", "divisions", "lname", "ts")
        # Rows that differ in nothing else are one event.
        rest = F.struct(
            "session", "min_ts", "lwv", "engagement", "revenue", "order_id", "max_session_start_time", "max_session_end_time"
        )
        times = F.size(F.collect_set(rest).over(Window.partitionBy(*key))).cast("long")
        bought = bought.select(*columns, times.alias("purchase_count"))

        nothing = F.lit(None)
        kind = few.schema["revenue"].dataType
        plain = kept.filter(~concerned).withColumns({"revenue": nothing.cast(kind), "order_id": nothing.cast("string")})
        other = plain.select(*columns).unionByName(few.filter(~purchase).select(*columns))
        return other.withColumn("purchase_count", nothing.cast("long")).unionByName(bought)

    @cached_property
    def enriched(self) -> DataFrame:
        """Kept rows with session attributes, order match and item divisions,
        collapsed to one row per distinct event and division."""
        rows = self._with_session(self.matched).withColumn("product_division", F.explode(_divisions(F.col("divisions"))))
        return rows.select(
            *DEALT,
            "ts",
            "min_ts",
            "platform",
            "lname",
            "lwv",
            "device",
            "engagement",
            "channel_group3",
            "product_division",
            "biz_pass1",
            "revenue",
            "order_id",
            "max_session_start_time",
            "max_session_end_time",
            "biz_type",
            "login_status",
            "timed",
            "first_open",
            "purchase_count",
        ).distinct()

    @cached_property
    def _dealt_rows(self) -> DataFrame:
        """Fact rows (see `rows`) where they were dealt, with `spread`.

        A session's carts are the first add-to-cart times of its date in each division.
        Its business type is the same on all rows, its carts' own one may differ.
        """
        e = self.enriched
        added = F.col("lname").isin(*ADD_TO_CART_EVENTS) & F.col("session").isNotNull()
        if not self.options.resolved_cart_segment:
            added &= F.col("biz_pass1") == F.col("biz_type")
        visit = Window.partitionBy(*DEALT)
        carts = []
        for d in DIVISIONS:
            own = added & (F.col("product_division") == d)
            found = F.struct(F.lit(d).alias("division"), F.min(F.when(own, F.col("ts"))).over(visit).alias("atc_time"))
            carts.append(F.when(_any(own).over(visit), found))
        viewing = F.coalesce(F.col("lname").isin(*CART_ATTRIBUTED_EVENTS), F.lit(False))
        j = e.withColumn("carts", F.array_compact(F.array(*carts)))
        j = j.withColumn("cart", F.explode_outer(F.when(viewing, F.col("carts"))))
        return j.select(
            *[c for c in e.columns if c != "product_division"],
            F.when(viewing, F.coalesce(F.col("cart.division"), F.lit(DEFAULT_DIVISION)))
            .otherwise(F.col("product_division"))
            .alias("product_division"),
            F.col("cart.atc_time").alias("atc_time"),
            F.when(viewing, F.lit(1)).otherwise(F.greatest(F.lit(1), F.size("carts"))).cast("long").alias("mult"),
        )

    @property
    def rows(self) -> DataFrame:
        """Fact rows: distinct events with purchase multiplicity and cart attribution."""
        return self._dealt_rows.drop("spread")

    # -------------------------------------------------------- entity cube
    @cached_property
    def cube(self) -> DataFrame:
        """The entity cube, computed once and checkpointed to the shared folder.

        Every report reads it several times (session, device and order counts,
        active users, time spent); checkpointing also cuts the lineage, so a lost
        executor never sends the reports back to the raw scan.  While it is
        built, the narrowed window rows and the bits of `unlike` (read by several
        branches of the plan) are kept in memory or on local disk.
        """
        kept = [self.base.persist(StorageLevel.MEMORY_AND_DISK), self.unlike.persist(StorageLevel.MEMORY_AND_DISK)]
        # Fill the cache before the plan's branches start, so the window is scanned once.
        self.unlike.count()
        try:
            return self.cube_plan.checkpoint(eager=True)
        finally:
            for df in kept:
                df.unpersist()

    @cached_property
    def cube_plan(self) -> DataFrame:
        """One row per (grain, division, channel, session, device, order) of the fact
        rows (more where session and device are both missing), with one flag per metric condition, summed revenue and weights, the
        order's amount and the longest measured duration; purchase history applied."""
        r = self._dealt_rows
        purchase = F.col("lname").isin(*PURCHASE_EVENTS)
        engaged = F.col("engagement") == "1"
        login = F.col("login_status") == "LOGIN"
        active = F.col("lname") == ACTIVE_EVENT
        cube = r.groupBy(*CUBE_KEY, "spread").agg(
            _any(engaged).alias("shopper"),
            _any(F.col("engagement") == "0").alias("bounce"),
            _any(F.col("lname").isin(*PDP_EVENTS) | (F.col("lwv") == PDP_WEBVIEW)).alias("pdp"),
            _any(F.col("lname").isin(*ADD_TO_CART_EVENTS)).alias("atc"),
            _any((F.col("lname") == CART_PAGE_EVENT) & (F.col("ts") >= F.col("atc_time"))).alias("cart"),
            _any(F.col("lname").isin(*CHECKOUT_EVENTS)).alias("checkout"),
            _any(purchase).alias("order"),
            _any(F.col("lname").isin(*INSTALL_EVENTS)).alias("install"),
            _any(F.col("lname").isin(*UNINSTALL_EVENTS)).alias("uninstall"),
            _any(active).alias("active"),
            _any(active & F.col("first_open")).alias("new_active"),
            _any(login & engaged).alias("login_shopper"),
            _any(purchase & login).alias("login_order"),
            _any(purchase & (F.col("purchase_count") == 1)).alias("buy_once"),
            _any(purchase & (F.col("purchase_count") >= 2)).alias("buy_repeat"),
            F.max("timed").alias("timed"),
            F.sum(F.col("revenue") * F.col("mult")).alias("revenue"),
            F.max("revenue").alias("order_revenue"),
            F.sum("mult").alias("weight"),
            F.max(F.col("ts") - F.col("min_ts")).alias("duration_micros"),
        )
        if self.with_history:
            h = self.history
            cube = cube.join(
                h,
                (cube["device"] == h["_h_device"])
                & (cube["biz_type"] == h["_h_biz"])
                & (cube["platform"] == h["_h_platform"]),
                "left",
            )
        day = F.to_date("event_date", "yyyy-MM-dd")
        lo, hi = F.add_months(day, -12 * self.options.lookback_years), F.date_sub(day, 1)
        first, last = lo, hi
        if not self.daily:
            ranges = [(_id(w), F.struct(*map(F.lit, r))) for w, r in zip(self.windows, self.lookbacks, strict=True)]
            own = F.create_map(*[x for pair in ranges for x in pair])[F.col("window_id")]
            first, last = own["col1"], own["col2"]
        words = words_of(self.lookbacks) if self.with_history else []
        cube = cube.withColumns({"_first": F.unix_date(first), "_last": F.unix_date(last)})
        bits = {w: F.col(f"days_{w}") for w in words}
        cube = cube.withColumn("days", count_days(bits, F.col("_first"), F.col("_last")))
        near = count_days(bits, F.greatest("_first", F.unix_date(lo)), F.least("_last", F.unix_date(hi)))
        cube = cube.withColumn("near_days", near)
        days = F.col("days")
        inside, outside = F.col("near_days") > 0, F.col("near_days") < days
        returning = (F.col("order") & inside) | F.col("buy_repeat")
        new = F.col("buy_once") & ((days == 0) | outside)
        copies = F.greatest(F.lit(1), days)
        return cube.select(
            *CUBE_KEY,
            *[c for c in ("shopper", "bounce", "pdp", "atc", "cart", "checkout", "order", "install", "uninstall",
                          "active", "new_active", "login_shopper", "login_order", "timed")],
            new.alias("new_buyer"),
            returning.alias("returning_buyer"),
            (F.col("revenue") * copies).alias("revenue"),
            (F.col("weight") * copies).alias("weight"),
            "order_revenue",
            "duration_micros",
        )

    @property
    def order_cells(self) -> DataFrame:
        """(grain, division, channel, order) of fact rows carrying an order, with
        whether a purchase row carries it and the order's amount."""
        return (
            self.cube.filter(F.col("order_id").isNotNull())
            .groupBy(*GRAIN, "product_division", "channel_group3", "order_id")
            .agg(F.max("order").alias("is_purchase"), F.max("order_revenue").alias("order_revenue"))
        )
