"""Classification rules, stored as ordered data and compiled to Spark `when` chains.

All tests are case-sensitive and work on the untrimmed text.  "contains" is an
unanchored substring test and "prefix" a starts-with test; both compile to
built-in string expressions, so classification stays inside whole-stage codegen.
A NULL input never passes a test.
"""

from __future__ import annotations

from dataclasses import dataclass
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Test:
    """Passes when the column contains any of `contains` or starts with any of
    `prefix` (or, with `ends`, starts with a prefix and ends with one of `ends`),
    unless it starts with any of `unless_prefix` or contains any of `unless_contains`.
    `not_null` passes on any non-NULL value."""

    column: str = "cid"
    contains: tuple[str, ...] = ()
    prefix: tuple[str, ...] = ()
    ends: tuple[str, ...] = ()
    unless_prefix: tuple[str, ...] = ()
    unless_contains: tuple[str, ...] = ()
    not_null: bool = False


@dataclass(frozen=True)
class Rule:
    """`label` applies when any alternative passes; an alternative is either one
    test or a tuple of tests that must all pass."""

    label: str
    any_of: tuple[Test | tuple[Test, ...], ...]


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def compile_test(t: Test, cols: dict[str, Column] | None = None) -> Column:
    c = (cols or {}).get(t.column, F.col(t.column))
    if t.not_null:
        hit = c.isNotNull()
    elif t.ends:
        hit = _any([c.startswith(p) for p in t.prefix]) & _any([c.endswith(e) for e in t.ends])
    else:
        hit = _any([c.contains(s) for s in t.contains] + [c.startswith(p) for p in t.prefix])
    unless = [c.startswith(p) for p in t.unless_prefix] + [c.contains(s) for s in t.unless_contains]
    return hit & ~_any(unless) if unless else hit


def compile_rule(r: Rule, cols: dict[str, Column] | None = None) -> Column:
    alternatives = []
    for alt in r.any_of:
        tests = alt if isinstance(alt, tuple) else (alt,)
        alternatives.append(reduce(lambda a, b: a & b, [compile_test(t, cols) for t in tests]))
    return _any(alternatives)


def compile_rules(rules: tuple[Rule, ...], default: str | None, cols: dict[str, Column] | None = None) -> Column:
    """First matching rule's label, else `default`."""
    expr = None
    for r in rules:
        pred = compile_rule(r, cols)
        expr = F.when(pred, F.lit(r.label)) if expr is None else expr.when(pred, F.lit(r.label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


# ---------------------------------------------------------------------------
# Marketing channel of a session's first campaign touch, 22 rules tried in
# order; tests read `cid` unless another column is named.
# ---------------------------------------------------------------------------
_PLA_EXCLUDED = ("us_pla_google-", "pla-", "pla_")
_SOCIAL = ("smc", "smp", "ecomfb")

CHANNEL_RULES: tuple[Rule, ...] = (
    Rule("PLA", (Test(contains=("pla-ecomm", "imecom_pla"), prefix=("pla-ecom",)),)),  # 1
    Rule("Display Retargeting", (Test(prefix=("dis-cnvr", "dis-ecomm", "disrtg-ecomm")),)),  # 2
    Rule("Social (Paid)", (Test(contains=("smp-ecomm",)),)),  # 3
    Rule("Paid Search", (Test(contains=("sem", "SEM")),)),  # 4
    Rule("Paid Search", (Test(contains=("ppc", "pcc", "PPC", "PCC"), unless_prefix=_PLA_EXCLUDED),)),  # 5
    Rule(
        "Paid Search - eComm",
        (
            Test(
                prefix=("us_ppc_google", "my_ppc_google", "sem-ecomm"),
                unless_prefix=_PLA_EXCLUDED + ("sem-mktg-",),
            ),
        ),
    ),  # 6
    Rule("Other Paid Ecomm", (Test(prefix=("opmc-ecom", "OPMC-ECOM")),)),  # 7
    Rule("Email - Upsell it", (Test(prefix=("eml-ecom", "eml-new-ecom1-cart", "eml-abdn", "EML-ABDN")),)),  # 8
    Rule(
        "Email - eComm",
        (Test(prefix=("emlcom-",), unless_prefix=("eml-ecom-cart-0516-", "eml-new-ecom1-cart-")),),
    ),  # 9
    Rule("Email - CRM", (Test(prefix=("em-", "eml-", "eml", "EML", "emlcrm-")),)),  # 10
    Rule("Email (Retired)", (Test(prefix=("em-", "eml-", "eml", "EML")),)),  # 11
    Rule("Display", (Test(prefix=("dis",)),)),  # 12
    Rule("PLA", (Test(contains=("pla_", "pla-")),)),  # 13
    Rule("Affiliate", (Test(contains=("afl", "AFL")),)),  # 14
    Rule("Push Notifications", (Test(prefix=("pnf",)), Test(contains=("psh",)))),  # 15
    Rule("Social (Paid)", (Test(contains=_SOCIAL),)),  # 16
    Rule("Other External Campaign", (Test(not_null=True),)),  # 17
    Rule("Natural Search", (Test(column="utm_medium", prefix=("organic",)),)),  # 18
    Rule(
        "Direct",
        (
            (Test(column="utm_source", contains=("direct",)), Test(column="utm_medium", contains=("none",))),
            (Test(column="utm_source", contains=("app",)), Test(column="utm_medium", contains=("intent_filter",))),
        ),
    ),  # 19
    Rule("Social (Free and Owned)", (Test(prefix=("smf-",)),)),  # 20
    Rule("Vanity", (Test(prefix=("van-",)),)),  # 21
    Rule("Referring Domains", (Test(contains=_SOCIAL),)),  # 22
)
DEFAULT_CHANNEL = "Direct"


def channel_of(cols: dict[str, Column] | None = None, promote_social_vanity: bool = False) -> Column:
    """Channel label from `cid`, `utm_source` and `utm_medium`.

    With `promote_social_vanity`, rules 20 and 21 are tried just before rule 17
    so that their prefixes can fire.
    """
    rules = CHANNEL_RULES
    if promote_social_vanity:
        rules = rules[:16] + rules[19:21] + rules[16:19] + rules[21:]
    return compile_rules(rules, DEFAULT_CHANNEL, cols)


# ---------------------------------------------------------------------------
# Product division of an item code: IM (mobile and IT), VD (video and display),
# HA (home appliances), else Others.  Rows are tried in order.
# ---------------------------------------------------------------------------
_IM_WORDS = ("mobile", "smartphone", "tablet", "watch", "wearable", "accessory", "laptop")
_IM_CODES = (
    "mob-", "phn-", "tab-", "wat-", "ear-", "acc-", "spk-", "cbl-",
    "chg-", "cvr-", "cas-", "scr-", "prt-", "kbd-", "mou-", "hub-",
)
_VD_WORDS = (
    "tv", "television", "monitor", "home_audio", "display", "audio", "projector", "soundbar", "lifestyle_display",
)
_VD_CODES = (
    "tv-", "mon-", "dis-", "prj-", "aud-", "snd-", "bar-", "sig-", "frm-",
    "lft-", "srs-", "lst-", "qled-", "neo-", "pnl-", "led-", "oled-", "qd-",
)
_VD_EXCLUDED = dict(unless_prefix=("f30",), unless_contains=("covergsm",))
_HA_WORDS = (
    "dishwasher", "oven", "refrigerator", "vacuum", "washing_machine",
    "home_appliance", "air_conditioner", "microwave", "washer", "dryer",
)
_HA_CODES = (
    "ref-", "fre-", "was-", "dry-", "dis-", "ove-", "mic-", "vac-", "air-",
    "acp-", "hum-", "cln-", "flt-", "bot-", "crp-", "rng-", "coo-",
)
_HA_MODELS = (
    "cfx", "frh", "frc", "fpc", "ra-kscrq", "s-1", "ra-k", "ra-b2", "ra-f", "ra-m", "ra-r", "ra-c",
    "haf", "f-hub", "hd", "vca", "ma-cf", "skk-", "sk-", "f-str", "f-mlt", "we357", "fsc1412z3",
    "p-", "we402", "we272", "we302", "ma-tk", "ra-timo", "rat42", "raf36",
)
_HA_MODEL_EXCLUDED = ("p-qt", "p-gt", "p-qs", "p-uh", "p-ut", "p-prj")

DIVISION_RULES: tuple[Rule, ...] = (
    Rule(
        "IM",
        (
            Test(column="item", prefix=_IM_WORDS, unless_contains=("iot",)),
            Test(column="item", prefix=_IM_CODES),
        ),
    ),
    Rule(
        "VD",
        (
            Test(column="item", prefix=_VD_WORDS),
            Test(column="item", prefix=_VD_CODES + ("micro led",), **_VD_EXCLUDED),
            Test(column="item", prefix=("be",), ends=("-h",), **_VD_EXCLUDED),
            Test(column="item", prefix=("un",), unless_prefix=("unspecified", "f30"), unless_contains=("covergsm",)),
            Test(column="item", prefix=("gu",), unless_prefix=("guijiaoyouhuiquan", "f30"), unless_contains=("covergsm",)),
            Test(column="item", prefix=("lh",), unless_prefix=("lh0", "f30"), unless_contains=("covergsm",)),
        ),
    ),
    Rule(
        "HA",
        (
            Test(column="item", prefix=_HA_WORDS),
            Test(column="item", prefix=_HA_CODES),
            Test(column="item", prefix=("ar",), unless_prefix=("artstore",)),
            Test(column="item", prefix=("nl",), unless_prefix=("nl-1yr",)),
            Test(column="item", prefix=("ms",), unless_prefix=("ms-kb", "ms-mo")),
            Test(column="item", prefix=_HA_MODELS, unless_prefix=_HA_MODEL_EXCLUDED),
        ),
    ),
)
DEFAULT_DIVISION = "Others"
DIVISIONS = ("IM", "VD", "HA", "Others")


def division_of(item: str | Column = "item") -> Column:
    """Division of an item code; NULL and unmatched items are Others."""
    c = F.col(item) if isinstance(item, str) else item
    return compile_rules(DIVISION_RULES, DEFAULT_DIVISION, {"item": c})


# ---------------------------------------------------------------------------
# Login signal and business type of one event row.
# ---------------------------------------------------------------------------
# SQL LIKE patterns on the parameter bag that mark a logged-in user.
LOGIN_PARAM_PATTERNS = (
    "%account%type%brand%account%",
    "%acct%type%brand%account%",
    "%loggedin_status, {null, null, true}%",
    "%forcelogin=true%",
)
LOGIN_ACCOUNT_TYPE = "brand_account"


def like_any_text(text: Column, pattern: str) -> Column:
    """SQL LIKE (case-sensitive; `%` any text, `_` any one character) in linear time.

    A pattern `%a%b%c%` holds when a, b and c occur in that order without
    overlapping; taking the earliest occurrence of each piece in turn is enough,
    so the test is a chain of `locate` calls instead of a backtracking regular
    expression (parameter bags run to several KB).  Pieces holding `_` are
    matched as unanchored regular expressions with a literal prefix.
    """
    if not (pattern.startswith("%") and pattern.endswith("%")):
        return text.like(pattern)
    pieces = [p for p in pattern.strip("%").split("%") if p]
    if any("_" in p for p in pieces):
        if len(pieces) != 1:
            return text.like(pattern)
        regex = "(?s)" + ".".join(re.escape(part) for part in pieces[0].split("_"))
        return text.rlike(regex)
    pos = F.lit(1)
    found = F.lit(True)
    for piece in pieces:
        at = _locate_from(piece, text, pos)
        found = found & (at > 0)
        pos = at + F.lit(len(piece))
    return F.when(text.isNotNull(), found)


def _locate_from(piece: str, text: Column, start: Column) -> Column:
    """1-based position of `piece` in `text` at or after `start`, 0 when absent."""
    return F.call_function("locate", F.lit(piece), text, start)


def login_signal(lname: Column, acct_type: Column, params: Column) -> Column:
    """True when the row shows a logged-in user (NULL-safe: never NULL)."""
    pred = (lname == "login") | (acct_type == LOGIN_ACCOUNT_TYPE)
    for p in LOGIN_PARAM_PATTERNS:
        pred = pred | like_any_text(params, p)
    return F.coalesce(pred, F.lit(False))


def biz_type_of(currentmode: Column, store_id: Column, cid: Column, utm_campaign: Column, params: Column) -> Column:
    """SMB (business shop mode), EPP (employee purchase), B2C or unknown, first match wins."""
    epp = (
        store_id.isNotNull()
        | cid.contains("epp")
        | utm_campaign.contains("epp")
        # 'store_name' followed by at least one more character, i.e. present in
        # the text without its last character (a plain substring search)
        | (F.instr(F.call_function("substring", params, F.lit(1), F.length(params) - 1), "store_name") > 0)
    )
    return (
        F.when(currentmode == "b2b", "SMB")
        .when(epp, "EPP")
        .when(currentmode == "b2c", "B2C")
        .otherwise("unknown")
    )


def history_biz_type_of(currentmode: Column, store_id: Column) -> Column:
    """Simpler business type used for purchase history rows."""
    return F.when(currentmode == "b2b", "SMB").when(store_id.isNotNull(), "EPP").otherwise("B2C")
