"""Rule vectors: one campaign id per reachable channel rule, the division edge
cases, and the rules that stay shadowed."""

import pytest
from pyspark.sql import functions as F

from martlet.functions.rules import channel_of, division_of

# (cid, expected channel)
CHANNEL_VECTORS = [
    ("pla-ecomm-1", "PLA"),
    ("x_imecom_pla", "PLA"),
    ("pla-ecom-a", "PLA"),
    ("dis-cnvr-a", "Display Retargeting"),
    ("a-smp-ecomm", "Social (Paid)"),
    ("sem-ecomm-a", "Paid Search"),
    ("eml-advertisement", "Paid Search"),
    ("us_ppc_google", "Paid Search"),
    ("opmc-ecom-a", "Other Paid Ecomm"),
    ("eml-abdn-a", "Email - Upsell it"),
    ("emlcom-a", "Email - eComm"),
    ("emlcrm-a", "Email - CRM"),
    ("display-a", "Display"),
    ("pla-ppc", "PLA"),
    ("x-afl", "Affiliate"),
    ("pnf-a", "Push Notifications"),
    ("a-psh", "Push Notifications"),
    ("smc-a", "Social (Paid)"),
    ("smf-a", "Other External Campaign"),
    ("van-a", "Other External Campaign"),
]

# (item, expected division)
DIVISION_VECTORS = [
    ("smartphone_x", "IM"),
    ("mob-iot", "IM"),
    ("tv-55", "VD"),
    ("be43-h", "VD"),
    ("un55", "VD"),
    ("dis-1", "VD"),
    ("dis-covergsm", "HA"),
    ("dishwasher", "HA"),
    ("ar12", "HA"),
    ("p-100", "HA"),
    ("mobile_iot", "Others"),
    ("unspecified", "Others"),
    ("lh01", "Others"),
    ("artstore", "Others"),
    ("ms-kb1", "Others"),
    ("p-qt1", "Others"),
    ("TV-55", "Others"),
    (" tv-55", "Others"),
    ("", "Others"),
    (None, "Others"),
    ("be43-h\n", "Others"),
    ("micro led 1", "VD"),
    ("nl-1yr", "Others"),
    ("nl2", "HA"),
]


def test_channel_vectors(spark):
    df = spark.createDataFrame(CHANNEL_VECTORS, "cid string, expected string").withColumn(
        "utm_source", F.lit(None).cast("string")
    ).withColumn("utm_medium", F.lit(None).cast("string"))
    got = {r.cid: r.label for r in df.select("cid", channel_of().alias("label")).collect()}
    assert got == dict(CHANNEL_VECTORS)


def test_shadowed_rules_fire_only_when_promoted(spark):
    df = spark.createDataFrame([("smf-a",), ("van-a",)], "cid string").select(
        "cid", F.lit(None).cast("string").alias("utm_source"), F.lit(None).cast("string").alias("utm_medium")
    )
    promoted = {r.cid: r.l for r in df.select("cid", channel_of(promote_social_vanity=True).alias("l")).collect()}
    assert promoted == {"smf-a": "Social (Free and Owned)", "van-a": "Vanity"}


def test_traffic_source_rules_need_no_cid(spark):
    df = spark.createDataFrame(
        [(None, "google", "organic"), (None, "(direct)", "(none)"), (None, "my_app", "intent_filter"), (None, "x", "y")],
        "cid string, utm_source string, utm_medium string",
    )
    got = [r.l for r in df.select(channel_of().alias("l")).collect()]
    assert got == ["Natural Search", "Direct", "Direct", "Direct"]


@pytest.mark.parametrize("item,expected", DIVISION_VECTORS)
def test_division_vectors(spark, item, expected):
    df = spark.createDataFrame([(item,)], "item string")
    assert df.select(division_of("item")).first()[0] == expected
