"""Ordered classification rules kept as a table, for lists of thousands of campaign codes.

`when` chains (see :mod:`martlet.functions.rules`) test every row against every rule.
Here each distinct value is cut into the pieces that some rule could name, and the
pieces meet the rules in an equi-join, so the work does not grow with values x rules.

A rule table has one row for each text that a rule names:

=============  ======  =========================================================
rule_no        int     place of the rule; the smallest that matches decides
label          string  what the rule gives
value          string  the text looked for, case-sensitive; empty: any non-NULL value
match          string  where: `prefix` (default), `suffix` or `contains`
column         string  the column tested, `cid` by default
alternative    int     a rule matches when one of its alternatives does (default 0) ...
condition      int     ... with all of its conditions, each by any of its texts (default 0)
exception      bool    this text makes its condition fail (default false)
=============  ======  =========================================================
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.rules import Rule, Test

RULE_TABLE_SCHEMA = (
    "rule_no int, label string, value string, match string, column string, "
    "alternative int, condition int, exception boolean"
)
_DEFAULTS = {"match": "prefix", "column": "cid", "alternative": 0, "condition": 0, "exception": False}
TOUCH_COLUMNS = ("cid", "utm_source", "utm_medium")


def _conditions(test: Test) -> Iterator[list[tuple[str, str, bool]]]:
    """(value, match, exception) of the texts of each condition that a test stands for."""
    unless = [(v, "prefix", True) for v in test.unless_prefix] + [(v, "contains", True) for v in test.unless_contains]
    if test.not_null:
        yield [("", "prefix", False), *unless]
    elif test.ends:
        yield [(v, "prefix", False) for v in test.prefix] + unless
        yield [(v, "suffix", False) for v in test.ends]
    else:
        yield [(v, "prefix", False) for v in test.prefix] + [(v, "contains", False) for v in test.contains] + unless


def rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    """A list of rules as a rule table, numbered from 1."""
    rows = []
    for number, rule in enumerate(rules, 1):
        for a, alternative in enumerate(rule.any_of):
            tests = alternative if isinstance(alternative, tuple) else (alternative,)
            conditions = [(test.column, texts) for test in tests for texts in _conditions(test)]
            for c, (column, texts) in enumerate(conditions):
                rows += [(number, rule.label, v, match, column, a, c, exception) for v, match, exception in texts]
    return spark.createDataFrame(rows, RULE_TABLE_SCHEMA)


def _complete(rules: DataFrame) -> DataFrame:
    """The rule table with defaults for columns that are left out or NULL."""
    given = {c: F.coalesce(F.col(c), F.lit(v)) if c in rules.columns else F.lit(v) for c, v in _DEFAULTS.items()}
    return rules.select(F.col("rule_no").cast("int").alias("rule_no"), "label", "value", *[v.alias(c) for c, v in given.items()])


def matching_rules(rows: DataFrame, rules: DataFrame, columns: tuple[str, ...] = TOUCH_COLUMNS) -> DataFrame:
    """Every rule that each distinct combination of `columns` passes, whatever the other
    rules say: `columns` and rule_no.  A test on a NULL or a column not listed fails."""
    terms = _complete(rules).filter(F.col("value").isNotNull())
    # A short list: the lengths of text that the rules name in each column.
    lengths = terms.agg(F.collect_set(F.struct("column", "match", F.length("value").alias("length")))).scalar()
    tested = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns]))
    # Read twice below: the checkpoint spares a second pass over the rows.
    values = rows.select(*columns).distinct().checkpoint().select(F.struct(*columns).alias("of"), tested.alias("t"))
    values = values.select("of", "t.column", "t.text").filter(F.col("text").isNotNull())

    last = F.length("text") - F.col("length") + 1
    starts = (
        F.when(F.col("match") == "prefix", F.array(F.lit(1)))
        .when(F.col("match") == "suffix", F.array(last))
        .when(F.col("match") == "contains", F.sequence(F.lit(1), last))
    )
    pieces = (
        values.select("column", "text")
        .distinct()
        .withColumn("named", lengths)
        .select("column", "text", F.explode("named").alias("named"))
        .filter((F.col("named.column") == F.col("column")) & (F.col("named.length") <= F.length("text")))
        .select("column", "text", "named.match", "named.length")
        .withColumn("piece", F.explode(F.array_distinct(F.transform(starts, lambda at: F.substring("text", at, F.col("length"))))))
    )
    condition = ["rule_no", "alternative", "condition"]
    passed = (
        pieces.withColumnRenamed("piece", "value")
        .join(terms, ["column", "match", "value"])
        .groupBy("column", "text", *condition)
        .agg(F.bool_or("exception").alias("excepted"))
        .filter(~F.col("excepted"))
    )
    needed = terms.groupBy("rule_no", "alternative").agg(F.count_distinct("condition").alias("needed"))
    return (
        values.join(passed, ["column", "text"])
        .groupBy("of", "rule_no", "alternative")
        .agg(F.count_distinct("condition").alias("met"))
        .join(needed, ["rule_no", "alternative"])
        .filter(F.col("met") == F.col("needed"))
        .select("of.*", "rule_no")
        .distinct()
    )


def classify_by_table(
    rows: DataFrame, rules: DataFrame, default: str | None, label: str, columns: tuple[str, ...] = TOUCH_COLUMNS
) -> DataFrame:
    """`rows` with the label of the first rule that each passes, else `default`, as column `label`."""
    first = matching_rules(rows, rules, columns).groupBy(*columns).agg(F.min("rule_no").alias("rule_no"))
    named = first.join(rule_labels(rules), "rule_no").select(*[F.col(c).alias(f"_{c}") for c in columns], F.col("label").alias("_label"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    found = rows.drop(label).join(named, same, "left").withColumn(label, F.coalesce("_label", F.lit(default)))
    return found.drop("_label", *[f"_{c}" for c in columns])


def rule_labels(rules: DataFrame) -> DataFrame:
    """One row for each rule: rule_no and label."""
    return rules.groupBy(F.col("rule_no").cast("int").alias("rule_no")).agg(F.min("label").alias("label"))


def audit_rules(rows: DataFrame, rules: DataFrame, columns: tuple[str, ...] = TOUCH_COLUMNS) -> DataFrame:
    """How many rows each rule matches and decides, and which earlier rule takes most of
    the others (ties: the smallest number): rule_no, label, matched, decided, blocking_rule.

    A rule that decides nothing can go without changing any of these rows."""
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    decided_by = F.min("rule_no").over(Window.partitionBy(*columns))
    pairs = matching_rules(counted, rules, columns).withColumn("by", decided_by)
    pairs = pairs.select(*[F.col(c).alias(f"_{c}") for c in columns], "rule_no", "by")
    by_rule = (
        counted.join(pairs, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
        .groupBy("rule_no", "by")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("rule_no")
        .agg(
            F.sum("rows").alias("matched"),
            F.sum(F.when(F.col("by") == F.col("rule_no"), F.col("rows"))).alias("decided"),
            F.max(F.when(F.col("by") < F.col("rule_no"), F.struct("rows", (-F.col("by")).alias("by")))).alias("block"),
        )
    )
    return (
        rule_labels(rules)
        .join(by_rule, "rule_no", "left")
        .select(
            "rule_no",
            "label",
            F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
            F.coalesce("decided", F.lit(0)).cast("long").alias("decided"),
            (-F.col("block.by")).alias("blocking_rule"),
        )
    )
