"""Rules kept as tables against the same rules as `when` chains."""

import pytest
from pyspark.sql import functions as F

from martlet.functions.rule_tables import audit_rules, classify_by_table, matching_rules, rule_table
from martlet.functions.rules import (
    CHANNEL_RULES,
    DEFAULT_CHANNEL,
    DEFAULT_DIVISION,
    DIVISION_RULES,
    compile_rule,
    channel_of,
    division_of,
)
from martlet import jobs
from test_rules import CHANNEL_VECTORS, DIVISION_VECTORS

TOUCHES = "cid string, utm_source string, utm_medium string"


@pytest.fixture(scope="module")
def touches(spark):
    """Campaign touches made up for the tests: one or more for every rule, NULLs, empty and repeated ones."""
    rows = [(cid, None, None) for cid, _ in CHANNEL_VECTORS] + [
        (None, "google", "organic"),
        (None, "(direct)", "(none)"),
        (None, "my_app", "intent_filter"),
        (None, "my_app", "(none)"),
        (None, None, None),
        ("", "direct", "organic"),
        ("sem-mktg-us_ppc_google", "direct", "none"),
        ("us_pla_google-ppc", None, "organic"),
        ("EML-ABDN-" + "x" * 3000, None, None),
    ]
    return spark.createDataFrame(rows + rows[:7], TOUCHES).cache()


def test_channels_equal_the_chain(spark, touches):
    got = classify_by_table(touches, rule_table(spark, CHANNEL_RULES), DEFAULT_CHANNEL, "label")
    want = touches.withColumn("label", channel_of())
    assert got.count() == want.count() and not got.exceptAll(want).count()


def test_divisions_equal_the_chain(spark):
    items = spark.createDataFrame([(item,) for item, _ in DIVISION_VECTORS], "item string")
    got = classify_by_table(items, rule_table(spark, DIVISION_RULES), DEFAULT_DIVISION, "division", ("item",))
    assert not got.exceptAll(items.withColumn("division", division_of())).count()


def test_audit_equals_testing_every_rule(spark, touches):
    passed = [F.coalesce(compile_rule(r), F.lit(False)) for r in CHANNEL_RULES]
    hits = [[i for i, hit in enumerate(row.p, 1) if hit] for row in touches.select(F.array(*passed).alias("p")).collect()]
    want = []
    for number, rule in enumerate(CHANNEL_RULES, 1):
        own = [h for h in hits if number in h]
        others = [h[0] for h in own if h[0] != number]
        block = min(others, key=lambda by: (-others.count(by), by)) if others else None
        want.append((number, rule.label, len(own), len(own) - len(others), block))
    assert [tuple(r) for r in audit_rules(touches, rule_table(spark, CHANNEL_RULES)).orderBy("rule_no").collect()] == want


def test_thousands_of_codes_join_by_equality(spark):
    rules = spark.range(10_000).selectExpr("int(id) + 1 as rule_no", "concat('group ', id % 7) as label", "concat('code-', id, '-') as value")
    rows = spark.range(2_000).selectExpr("concat('code-', id * 9, '-summer') as cid", *["string(null) as utm_source", "string(null) as utm_medium"])
    found = classify_by_table(rows, rules, "none", "label")
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    assert "Cartesian" not in found._jdf.queryExecution().toString()
    want = {f"code-{i * 9}-summer": f"group {i * 9 % 7}" if i * 9 < 10_000 else "none" for i in range(2_000)}
    assert {r.cid: r.label for r in found.collect()} == want


def test_empty_tables(spark, touches):
    none = rule_table(spark, CHANNEL_RULES).limit(0)
    assert {r.label for r in classify_by_table(touches, none, "Direct", "label").collect()} == {"Direct"}
    assert not matching_rules(touches.limit(0), rule_table(spark, CHANNEL_RULES)).count()
    assert {r.matched for r in audit_rules(touches.limit(0), rule_table(spark, CHANNEL_RULES)).collect()} == {0}


def test_rules_that_decide_nothing_can_go(spark, data_root):
    audit = jobs.channel_rule_audit(spark, f"{data_root}/sf0.001").orderBy("rule_no").collect()
    assert [r.rule_no for r in audit] == list(range(1, 23))
    kept = tuple(CHANNEL_RULES[r.rule_no - 1] for r in audit if r.decided_visits)
    moved = jobs.channel_rule_impact(spark, f"{data_root}/sf0.001", revised=kept)
    as_table = jobs.channel_rule_impact(spark, f"{data_root}/sf0.001", revised=rule_table(spark, kept))
    assert not moved.filter("current_channel <> revised_channel").count()
    assert sorted(moved.collect()) == sorted(as_table.collect())
