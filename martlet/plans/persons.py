"""Devices of the same person, joined through the accounts used on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import PURCHASE_EVENTS
from martlet.functions.amounts import WHITE_SPACE
from martlet.plans.behaviour import buyer_segment
from martlet.sources.events import event_day

#: A device with more accounts is a shared handset, which tells nothing about persons.
MOST_ACCOUNTS = 10


def _hang(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them and the node itself: either
    the larger ones (of all neighbours), or the smaller ones and the node."""
    if all_neighbours:
        links = links.union(links.select("low", "high")).toDF("high", "low")
    least = links.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    met = links.join(least, "high")
    if all_neighbours:
        moved = met.filter("low > high").select("low", "least")
    else:
        moved = met.select("low", "least").union(least.select("high", "least"))
    return moved.toDF("high", "low").filter("high <> low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches through `links` (high, low), where high
    is the larger one: node, first.  Nodes without links are not listed.

    Alternates two ways of hanging nodes on smaller ones until every node hangs on
    its group's smallest, which takes about as many rounds as the logarithm of the
    longest chain.  Each round is checkpointed, so lost executors repeat one round only.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    links = links.distinct().checkpoint()
    before, now = None, state(links)
    while now != before:
        links = _hang(_hang(links, True), False).checkpoint()
        before, now = now, state(links)
    return links.toDF("node", "first")


def device_persons(events: DataFrame, most_accounts: int = MOST_ACCOUNTS) -> DataFrame:
    """The person of each device, named by the smallest of the person's devices.

    Devices with a common account belong together, over any number of steps.  Devices
    with more than `most_accounts` accounts are shared handsets: they join nobody and,
    like devices without an account, are persons of their own.
    """
    named = F.btrim("user_id", F.lit(WHITE_SPACE)) != ""
    pairs = (
        events.filter(F.col("app_instance_id").isNotNull())
        .select(F.col("app_instance_id").alias("device"), F.when(named, F.col("user_id")).alias("account"))
        .distinct()
    )
    devices = pairs.groupBy("device").agg(F.count("account").alias("accounts"))
    personal = devices.filter(F.col("accounts").between(1, most_accounts)).select("device")
    held = pairs.filter("account is not null").join(personal, "device", "left_semi")
    first = held.groupBy("account").agg(F.min("device").alias("low"))
    links = held.join(first, "account").select(F.col("device").alias("high"), "low").filter("high <> low")
    return devices.join(connected(links), F.col("device") == F.col("node"), "left").select(
        F.col("device").alias("app_instance_id"), F.coalesce("first", "device").alias("person_id")
    )


def person_buyers(events: DataFrame, years: int = 2, most_accounts: int = MOST_ACCOUNTS) -> DataFrame:
    """New and returning buyers of each day counted as persons.

    A person returns who bought within the years before, on any device or platform.
    Only the latest earlier purchase decides, so a person's days are sorted once.
    """
    bought: Column = F.lower("event_name").isin(*PURCHASE_EVENTS)
    purchases = (
        events.filter(bought & F.col("app_instance_id").isNotNull())
        .select("app_instance_id", event_day("event_date").alias("day"), F.struct("platform", buyer_segment().alias("biz_type")).alias("part"))
        .filter("day is not null")
        .distinct()
    )
    days = (
        purchases.join(device_persons(events, most_accounts), "app_instance_id")
        .groupBy("person_id", "day")
        .agg(F.collect_set("part").alias("parts"))
    )
    before = F.lag("day").over(Window.partitionBy("person_id").orderBy("day"))
    returning = F.coalesce(before >= F.add_months("day", -12 * years), F.lit(False))
    return (
        days.withColumn("returning", returning)
        .select(F.date_format("day", "yyyy-MM-dd").alias("event_date"), F.explode("parts").alias("part"), "returning")
        .groupBy("event_date", "part.platform", "part.biz_type")
        .agg(
            F.count_if(~F.col("returning")).alias("new_ordered_visitor"),
            F.count_if("returning").alias("exist_ordered_visitor"),
        )
    )
