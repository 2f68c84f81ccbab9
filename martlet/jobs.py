"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (`app_event_log.parquet`, `app_event_late.parquet`,
`extract_windows.parquet`) and returns the job's result as a DataFrame.

Window-based jobs use reporting window 1 of `extract_windows` unless told
otherwise.  Jobs that write tables put them under the cluster's shared folder
(see :func:`martlet.sources.sinks.shared_dir`) unless `out_dir` is given.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.config import MartOptions, ReportWindow
from martlet.functions.rules import CHANNEL_RULES
from martlet.plans import behaviour, campaigns, funnel, lengths, nightly, orders as order_reports, persons
from martlet.plans import late as late_figures
from martlet.plans.fact import EventFact
from martlet.plans.reports import ROLLUP_COLUMNS, TrafficReport
from martlet.plans.stages import FACT_COLUMNS, IDENTITY, MartStages
from martlet.schema import EVENT_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from martlet.sources import ingest
from martlet.sources.events import event_day, read_events, read_late_events, read_windows, window_of, windows_of
from martlet.sources.sinks import replace_partition, table_path, write_mart

RULE_KEY = ["event_date_local", "country_cd", "biz_type", "platform", "product_division"]


def output_path(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> str:
    """Output folder of a job: under `out_dir` or the shared folder, one per job
    and input folder, so runs over different inputs never share tables,
    ledgers or stream checkpoints."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, f"{name}/{digest}", out_dir)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, f"{data_dir}/app_event_log.parquet")


def _late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_late_events(spark, f"{data_dir}/app_event_late.parquet")


def _window(spark: SparkSession, data_dir: str, window: int | ReportWindow = 1) -> ReportWindow:
    """A range of dates as given, or the one with this number in `extract_windows`."""
    if isinstance(window, ReportWindow):
        return window
    return window_of(spark, f"{data_dir}/extract_windows.parquet", window)


def _report(spark, data_dir, window=1, options=None, with_history=True) -> TrafficReport:
    return TrafficReport(_log(spark, data_dir), _window(spark, data_dir, window), options, with_history=with_history)


def _stages(spark, data_dir, window=1, options=None) -> MartStages:
    return MartStages(_log(spark, data_dir), _window(spark, data_dir, window), options)


# ---------------------------------------------------------------- reports
def traffic_mart(spark: SparkSession, data_dir: str, window: int | ReportWindow = 1, out_dir: str | None = None) -> DataFrame:
    """The daily report of one window, written partitioned by `event_date_local`
    (replacing exactly its dates) and returned in report order.

    The result reads the written table: use or copy it before the next run."""
    report = _report(spark, data_dir, window)
    path = output_path(spark, data_dir, "traffic_mart", out_dir)
    write_mart(report.traffic_mart, path)
    written = spark.read.schema(REPORT_SCHEMA).parquet(path).filter(F.col("event_date_local").isin(report.dates()))
    return written.select(*REPORT_COLUMNS).orderBy(
        *[F.col(c).asc_nulls_last() for c in ("event_date_local", "biz_type", "platform", "product_division", "channel_group3")]
    )


def traffic_mart_by_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily report of every window, each from its own days only and written as
    partition `window_id=<id>` (replacing only that window's earlier output)."""
    windows = windows_of(spark, f"{data_dir}/extract_windows.parquet")
    return _write_windows(spark, data_dir, _log(spark, data_dir), windows, out_dir)


def traffic_mart_window_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily reports of all windows as one table, rewritten as a whole, so that
    windows no longer listed leave nothing behind."""
    path = output_path(spark, data_dir, "traffic_mart_window_cube", out_dir)
    windows = windows_of(spark, f"{data_dir}/extract_windows.parquet")
    if windows:
        report = TrafficReport(_log(spark, data_dir), windows).traffic_mart
    else:
        report = spark.createDataFrame([], f"window_id bigint, {REPORT_SCHEMA}")
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(f"window_id bigint, {REPORT_SCHEMA}").parquet(path)


def _write_windows(spark, data_dir, log, windows, out_dir) -> DataFrame:
    """Compute the reports of these windows over `log` in one pass, replace each
    one's partition of the table that dashboards read, and return their rows."""
    path = output_path(spark, data_dir, "traffic_mart_by_window", out_dir)
    if not windows:
        return spark.createDataFrame([], f"window_id bigint, {REPORT_SCHEMA}")
    reports = TrafficReport(log, windows).traffic_mart.checkpoint()
    for w in windows:
        replace_partition(reports.filter(F.col("window_id") == w.window_id), path, "window_id", w.window_id)
    table = spark.read.schema(f"{REPORT_SCHEMA}, window_id bigint").parquet(path)
    return table.filter(F.col("window_id").isin([w.window_id for w in windows])).select("window_id", *REPORT_COLUMNS)


def nightly_traffic_mart(
    spark: SparkSession, data_dir: str, days: list[date] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every day's report on its own, from its events and the purchase days that earlier
    runs stored; `days` limits a run to these dates."""
    tables = [output_path(spark, data_dir, f"nightly/{x}", out_dir) for x in ("report", "purchase_days", "days")]
    return nightly.publish_days(_log(spark, data_dir), *tables, days)


def traffic_mart_corrected(spark: SparkSession, data_dir: str, window=1) -> DataFrame:
    """The daily report with every correction switched on."""
    return _report(spark, data_dir, window, options=MartOptions.corrected()).traffic_mart


def daily_division_rollup(spark: SparkSession, data_dir: str, window=1) -> DataFrame:
    return _report(spark, data_dir, window).daily_division_rollup


def total_report(spark: SparkSession, data_dir: str, window=1) -> DataFrame:
    return _report(spark, data_dir, window).total_report


def channel_report(spark: SparkSession, data_dir: str, window=1) -> DataFrame:
    return _report(spark, data_dir, window).channel_report


#: Metrics that depend on purchases before the window.
HISTORY_METRICS = {"revenue", "adobe_app_new_ordered_visitor", "adobe_app_exist_ordered_visitor"}


def _metric(spark, data_dir, window, *names, options=None) -> DataFrame:
    once = options is not None and (options.dedup_revenue or options.guest_orders)
    with_history = bool(HISTORY_METRICS.intersection(names) - ({"revenue"} if once else set()))
    report = _report(spark, data_dir, window, options, with_history)
    return report.daily_division_rollup.select(*RULE_KEY, *names)


def app_install(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "app_install")


def app_uninstall(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "app_uninstall")


def shopper_visit(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "shopper_visit")


def bounce(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "bounce")


def pdp_visit(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "pdp_visit")


def add_to_cart_visit(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "add_to_cart_visit")


def cart_page_visit(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "cart_page_visit")


def checkout_page_visit(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "checkout_page_visit")


def order_visit(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "order_visit")


def orders(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "orders")


def revenue(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "revenue")


def total_unique_visitors(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_total_unique_visitor")


def active_users(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_active_user")


def new_active_users(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_new_active_user")


def login_unique_visitors(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_login_unique_visitor")


def ordered_unique_visitors(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_ordered_unique_visitor")


def login_ordered_visitors(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_login_ordered_visitor")


def new_ordered_visitors(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_new_ordered_visitor")


def returning_ordered_visitors(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "adobe_app_exist_ordered_visitor")


def dot_com_visits(spark, data_dir, window=1):
    r = _report(spark, data_dir, window, with_history=False).daily_division_rollup
    return r.select(*RULE_KEY, F.col("shopper_visit").alias("dot_com_visit"), F.col("shopper_visit").alias("entry"))


def monthly_active_users(spark, data_dir, window=1):
    r = _report(spark, data_dir, window, with_history=False)
    return r.monthly_active.select(
        F.lit(r.options.country).alias("country_cd"),
        "platform",
        "biz_type",
        F.col("period").alias("event_date_mau"),
        "adobe_app_monthly_active_user",
    )


def _weekly(spark, data_dir, window, iso):
    r = _report(spark, data_dir, window, options=MartOptions(iso_week_year=iso), with_history=False)
    return r.weekly_active.select(
        F.lit(r.options.country).alias("country_cd"),
        "platform",
        "biz_type",
        F.col("period").alias("event_date_wau"),
        "adobe_app_weekly_active_user",
    )


def weekly_active_users(spark, data_dir, window=1):
    return _weekly(spark, data_dir, window, iso=False)


def iso_week_active_users(spark, data_dir, window=1):
    return _weekly(spark, data_dir, window, iso=True)


def time_spent(spark, data_dir, window=1):
    r = _report(spark, data_dir, window)
    return r.time_spent.select(
        F.col("event_date").alias("event_date_local"),
        F.lit(r.options.country).alias("country_cd"),
        "biz_type",
        "platform",
        "product_division",
        "time_spent",
    )


def session_durations(spark, data_dir, window=1):
    """Longest measured duration (tenths of a second) of each timed session per report group."""
    r = _report(spark, data_dir, window, with_history=False)
    cube = r.fact.cube.filter(F.col("timed") & F.col("session").isNotNull())
    return cube.groupBy("event_date", "biz_type", "platform", "session").agg(
        (F.max("duration_micros").cast("double") / F.lit(1e7)).alias("duration")
    ).select(
        F.col("event_date").alias("event_date_local"),
        F.lit(r.options.country).alias("country_cd"),
        "biz_type",
        "platform",
        F.col("session").alias("unique_session_id"),
        "duration",
    )


# ------------------------------------------------------------ corrections
def revenue_dedup(spark, data_dir, window=1):
    return _metric(spark, data_dir, window, "revenue", options=MartOptions(dedup_revenue=True))


def orders_with_guests(spark, data_dir, window=1):
    """Orders and once-per-order revenue counting guest checkouts and `purchase` rows.

    The cells are those of the default report; orders are the purchase rows' own
    transaction ids.
    """
    default = _report(spark, data_dir, window, with_history=False).daily_division_rollup.select(*RULE_KEY)
    guest = _metric(spark, data_dir, window, "orders", "revenue", options=MartOptions(guest_orders=True))
    return _on_cells(default, guest, ["orders", "revenue"])


def _on_cells(cells: DataFrame, values: DataFrame, cols: list[str]) -> DataFrame:
    v = values.select(*[F.col(k).alias(f"_v_{k}") for k in RULE_KEY], *cols)
    cond = None
    for k in RULE_KEY:
        c = cells[k].eqNullSafe(v[f"_v_{k}"])
        cond = c if cond is None else cond & c
    out = cells.join(v, cond, "left").select(*RULE_KEY, *cols)
    return out.fillna(0, subset=cols)


def exclusive_buyers(spark, data_dir, window=1):
    r = _metric(
        spark,
        data_dir, window,
        "adobe_app_new_ordered_visitor",
        "adobe_app_exist_ordered_visitor",
        options=MartOptions(exclusive_buyers=True),
    )
    return r.select(
        *RULE_KEY,
        F.col("adobe_app_new_ordered_visitor").alias("new_ordered_visitor"),
        F.col("adobe_app_exist_ordered_visitor").alias("exist_ordered_visitor"),
    )


def session_time_spent_seconds(spark, data_dir, window=1):
    r = _report(spark, data_dir, window, options=MartOptions(session_seconds=True), with_history=False)
    return r.time_spent.select(
        F.col("event_date").alias("event_date_local"),
        F.lit(r.options.country).alias("country_cd"),
        "biz_type",
        "platform",
        "product_division",
        "time_spent",
    )


def cart_visits_resolved_segment(spark, data_dir, window=1):
    default = _report(spark, data_dir, window, with_history=False).daily_division_rollup.select(*RULE_KEY)
    resolved = _metric(spark, data_dir, window, "cart_page_visit", options=MartOptions(resolved_cart_segment=True))
    return _on_cells(default, resolved, ["cart_page_visit"])


def channel_utm_fallback(spark, data_dir, window=1):
    return _stages(spark, data_dir, window, options=MartOptions(utm_fallback=True)).channels


def own_item_list(spark, data_dir, window=1):
    return _stages(spark, data_dir, window, options=MartOptions(own_item_list=True)).items


# ------------------------------------------------------------------ stages
def drop_noise_events(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).kept_rows


def normalize_events(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).normalized


def explode_event_items(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).items


def classify_division(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).divisions


def attach_item_divisions(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).item_rows.select(*IDENTITY, "product_division")


def first_touch(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).touches


def classify_channel(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).channels


def attribute_session_channel(spark, data_dir, window=1):
    from martlet.operators.attribution import attribute_session_channel as attach

    s = _stages(spark, data_dir, window)
    return attach(s.normalized, s.channels).select(*IDENTITY, "channel_group3")


def flag_login(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).flag_login_rows()


def classify_biz_type(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).biz_type_rows()


def propagate_device_login(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).device_login_rows()


def propagate_session_login(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).session_login_rows()


def resolve_session_biz_type(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).session_biz_type_rows()


def transaction_revenue(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).orders


def attach_revenue(spark, data_dir, window=1):
    from martlet.operators.commerce import attach_revenue as attach

    s = _stages(spark, data_dir, window)
    return attach(s.normalized, s.orders).select(*IDENTITY, "transaction_id", "revenue")


def enrich_events(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).enriched


def dedup_events(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).dedup


def first_add_to_cart(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).carts


def purchase_history(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).history


def attribute_cart_division(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).cart_attributed.select(*IDENTITY, "biz_type", "product_division", "atc_time")


def attach_purchase_history(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).fact.select(*FACT_COLUMNS)


def purchase_multiplicity(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).purchase_count_rows()


def event_duration(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).duration_rows()


def calendar_keys(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).calendar()


def flag_first_open_session(spark, data_dir, window=1):
    return _stages(spark, data_dir, window).first_open_sessions()


def event_fact(spark, data_dir, window=1):
    """The weighted fact rows every report reads, with their calendar keys.

    One row per distinct event and division (per cart row for cart and checkout
    page views); `mult` is the number of cart rows the event stands for.
    """
    from martlet.operators.periods import month_key, week_key

    f = EventFact(_log(spark, data_dir), _window(spark, data_dir, window))
    day = F.to_date("event_date", "yyyy-MM-dd")
    return f.rows.drop("window_id").select(
        "*",
        day.alias("event_date_form"),
        month_key(day).alias("event_date_mau"),
        week_key(day).alias("event_date_wau"),
        ((F.col("ts") - F.col("min_ts")).cast("double") / F.lit(1e7)).alias("timespenttotal"),
    )


def stage_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stage of window 1 as its own table; returns (stage, path, rows)."""
    s = _stages(spark, data_dir)
    root = output_path(spark, data_dir, "stages", out_dir)
    out = []
    for name in MartStages.NAMES:
        path = f"{root}/{name}"
        s.store(name, path)
        out.append((name, path))
    parts = [
        spark.read.parquet(p).groupBy().count().select(F.lit(n).alias("stage"), F.lit(p).alias("path"), F.col("count").alias("rows"))
        for n, p in out
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ------------------------------------------------------- funnel and approx
def channel_daily_funnel(spark, data_dir, window=1):
    return funnel.channel_daily_funnel(_log(spark, data_dir), _window(spark, data_dir, window))


def ordered_funnel_daily(spark, data_dir, window=None, minutes=30):
    """Visits that went through the shopping funnel step by step, by day and channel."""
    return funnel.ordered_daily_funnel(_log(spark, data_dir), _window(spark, data_dir, window or OCTOBER), minutes)


def approx_channel_funnel(spark, data_dir, window=1):
    return funnel.approx_channel_funnel(_log(spark, data_dir), _window(spark, data_dir, window))


def approx_active_users(spark, data_dir):
    return funnel.approx_active_users(_log(spark, data_dir))


# ---------------------------------------------------- devices and products
OCTOBER = ReportWindow.of("2024-10-01", "2024-10-31")


def tagging_coverage_daily(spark, data_dir):
    """Missing tags by day and event type, to see from when on figures can be trusted."""
    return behaviour.tagging_coverage(_log(spark, data_dir))


def install_retention(spark, data_dir):
    """Devices of each install day still active on each later day."""
    return behaviour.install_retention(_log(spark, data_dir))


def rolling_active_users(spark, data_dir):
    """Active devices of the last 1, 7 and 28 days, for every day and platform."""
    return behaviour.rolling_active_users(_log(spark, data_dir))


def abandoned_carts(spark, data_dir, window=OCTOBER):
    """Products put in the cart and not bought since, for reminders."""
    return behaviour.abandoned_carts(_log(spark, data_dir), _window(spark, data_dir, window))


def product_funnel_daily(spark, data_dir, window=OCTOBER):
    """Visits that viewed, carted and ordered each product, by day."""
    return behaviour.product_funnel(_log(spark, data_dir), _window(spark, data_dir, window))


def buyer_history_daily(spark, data_dir):
    """New and returning buyers of every day, each judged by its own two years before."""
    return behaviour.buyer_history(_log(spark, data_dir))


def device_persons(spark, data_dir, most_accounts=persons.MOST_ACCOUNTS):
    """Devices that belong to the same person, joined through the accounts used on them."""
    return persons.device_persons(_log(spark, data_dir), most_accounts)


def person_buyers_daily(spark, data_dir):
    """New and returning buyers per day counted as persons, whatever device they use."""
    return persons.person_buyers(_log(spark, data_dir))


def session_length_percentiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median and 90th percentile of visit length per window, from stored daily summaries."""
    path = output_path(spark, data_dir, "visit_lengths", out_dir)
    summaries = lengths.daily_lengths(_log(spark, data_dir))
    summaries.write.mode("overwrite").parquet(path)
    windows = read_windows(spark, f"{data_dir}/extract_windows.parquet")
    return lengths.length_percentiles(spark.read.schema(summaries.schema).parquet(path), windows)


def order_reconciliation(spark, data_dir, window=OCTOBER, revenue_scale=2):
    """True amount and reported revenue of each order, and why they differ."""
    return order_reports.reconcile_orders(_log(spark, data_dir), _window(spark, data_dir, window), revenue_scale)


def order_channel_credit(spark, data_dir, window=OCTOBER, days=30):
    """Orders credited to the campaigns of the weeks before, not of the visit alone."""
    return order_reports.credit_channels(_log(spark, data_dir), _window(spark, data_dir, window), days)


def install_cohort_value(spark, data_dir, days=30):
    """Buyers, orders and revenue of new users in the first days after install, by month and channel."""
    return campaigns.install_cohort_value(_log(spark, data_dir), days)


def channel_removal_effect(spark, data_dir, window=OCTOBER):
    """Orders that would be lost without each marketing channel, judged from all campaign paths."""
    return campaigns.channel_removal_effect(_log(spark, data_dir), _window(spark, data_dir, window))


def channel_rule_impact(spark, data_dir, window=OCTOBER, revised=None):
    """What revised channel rules would move."""
    return funnel.rule_impact(_log(spark, data_dir), _window(spark, data_dir, window), revised)


def channel_rule_audit(spark, data_dir, window=OCTOBER, rules=CHANNEL_RULES):
    """Which channel rules decide visits, which never do, and what stands in their way."""
    return funnel.rule_audit(_log(spark, data_dir), _window(spark, data_dir, window), rules)


# ------------------------------------------------------------- ingestion
def ingest_traffic_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw log, quarantine bad rows, write good rows to the event table
    together with the daily purchase-day table the reports' history step reads."""
    table = output_path(spark, data_dir, "events", out_dir)
    good = ingest.ingest_events(_log(spark, data_dir), table, output_path(spark, data_dir, "events_quarantine", out_dir))
    ingest.write_purchase_days(spark, table, output_path(spark, data_dir, "purchase_days", out_dir))
    return good


def ingest_late_batches(spark: SparkSession, data_dir: str, batch: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate late batches and append their good rows to the event table.

    With `batch`, only that batch is loaded; otherwise every delivered batch.  Each one
    replaces what it loaded before, and only the dates it touches are read again.  Returns the good rows loaded.
    """
    late = _late(spark, data_dir)
    table = output_path(spark, data_dir, "events", out_dir)
    quarantine = output_path(spark, data_dir, "events_quarantine", out_dir)
    if batch is None:
        days = ingest.ingest_late_batches(late, table, quarantine)
    else:
        days = ingest.ingest_late_batch(late, batch, table, quarantine)
    ingest.write_purchase_days(spark, table, output_path(spark, data_dir, "purchase_days", out_dir), days)
    loaded = F.col("load_batch") > 0 if batch is None else F.col("load_batch") == batch
    return ingest.read_event_table(spark, table).filter(loaded).select(*EVENT_COLUMNS, "loaded_at", "load_batch")


def merge_late_events(spark: SparkSession, data_dir: str, cutoff: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The corrected log: distinct rows of the log and good late rows up to `cutoff`,
    kept as a table partitioned by `event_date` with a ledger of what was merged."""
    name = f"merged_log_{'all' if cutoff is None else cutoff}"
    return ingest.merge_changed_dates(
        _log(spark, data_dir),
        _late(spark, data_dir),
        output_path(spark, data_dir, name, out_dir),
        output_path(spark, data_dir, f"{name}_ledger", out_dir),
        cutoff,
    )


def restate_traffic_mart(spark: SparkSession, data_dir: str, cutoff: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Recompute, over the merged log, every window whose dates received new rows.

    Each affected window replaces its partition of the table that
    `traffic_mart_by_window` writes; the other windows stay as they are and return
    no rows.
    """
    merged = merge_late_events(spark, data_dir, cutoff, out_dir)
    return _write_windows(spark, data_dir, merged, _late_windows(spark, data_dir, cutoff), out_dir)


def _late_windows(spark: SparkSession, data_dir: str, cutoff: int | None) -> list[ReportWindow]:
    """The windows on whose dates late rows fall that are new to the log."""
    new = ingest.new_late_rows(_log(spark, data_dir), _late(spark, data_dir), cutoff)
    windows = windows_of(spark, f"{data_dir}/extract_windows.parquet")
    bounds = spark.createDataFrame([(w.window_id, w.start, w.end) for w in windows], "window_id bigint, start date, end date")
    days = new.select(event_day("event_date").alias("day")).distinct()
    hit = bounds.join(days, F.col("day").between(F.col("start"), F.col("end")), "left_semi").select("window_id")
    affected = {r.window_id for r in hit.collect()}
    return [w for w in windows if w.window_id in affected]


def restated_figures(spark: SparkSession, data_dir: str, cutoff: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Which report figures late events change, from what value to what value.

    Computes the affected windows over the log and over the merged log; the tables that
    dashboards read stay as they are, so that a restatement can be reviewed first."""
    windows = _late_windows(spark, data_dir, cutoff)
    merged = merge_late_events(spark, data_dir, cutoff, out_dir)
    if not windows:
        nothing = spark.createDataFrame([], f"window_id bigint, {REPORT_SCHEMA}")
        return late_figures.changed_figures(nothing, nothing)
    before, after = (TrafficReport(log, windows).traffic_mart.checkpoint() for log in (_log(spark, data_dir), merged))
    return late_figures.changed_figures(before, after)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each date's events were on the days after it, to know when to publish."""
    return late_figures.arrival_completeness(_log(spark, data_dir), _late(spark, data_dir))


# -------------------------------------------------------------- streaming
def stream_ingest_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the on-time log, then the late deliveries, into the event table
    (exactly once, resumable); returns the event table."""
    from martlet.streaming.ingest import read_event_table, run_ingest_stream

    root = output_path(spark, data_dir, "stream_ingest", out_dir)
    for name, late in (("app_event_log", False), ("app_event_late", True)):
        run_ingest_stream(
            spark, f"{data_dir}/{name}*.parquet", late, f"{root}/events", f"{root}/quarantine", f"{root}/checkpoints/{name}"
        )
    return read_event_table(spark, f"{root}/events")


def stream_channel_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming daily funnel per first-touch channel over the corrected log."""
    from martlet.streaming.funnel import run_channel_funnel_stream

    root = output_path(spark, data_dir, "stream_channel_funnel", out_dir)
    return run_channel_funnel_stream(
        spark,
        f"{data_dir}/app_event_log*.parquet",
        f"{data_dir}/app_event_late*.parquet",
        f"{root}/state",
        f"{root}/funnel",
        f"{root}/checkpoint",
    )


def stream_session_channel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live marketing channel of every visit over the corrected log."""
    from martlet.streaming.channels import run_session_channel_stream

    root = output_path(spark, data_dir, "stream_session_channel", out_dir)
    return run_session_channel_stream(
        spark, f"{data_dir}/app_event_log*.parquet", f"{data_dir}/app_event_late*.parquet", f"{root}/table", f"{root}/checkpoint"
    )


def stream_daily_active_devices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming count of active devices per day and platform over the corrected log."""
    from martlet.streaming.funnel import run_active_devices_stream

    root = output_path(spark, data_dir, "stream_active_devices", out_dir)
    return run_active_devices_stream(
        spark, f"{data_dir}/app_event_log*.parquet", f"{data_dir}/app_event_late*.parquet", f"{root}/table", f"{root}/checkpoint"
    )
