"""Order amounts stored as text with thousands separators, e.g. '1,299.50'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(15,0)"
# A plain decimal number: optional sign, digits, at most one point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


WHITE_SPACE = " \t\n\r\v\f"


def amount_text(value: Column) -> Column:
    """The amount without commas and outer white space."""
    return F.btrim(F.replace(value, F.lit(",")), F.lit(WHITE_SPACE))


def is_plain_amount(value: Column) -> Column:
    """True when the text, without commas and outer white space, is a plain decimal number."""
    return amount_text(value).rlike(PLAIN_DECIMAL)


def order_amount(value: Column, strict: bool = True, kind: str = AMOUNT_TYPE) -> Column:
    """Amount as a decimal of this kind, rounded half away from zero ('1,234.5' gives
    1235 as decimal(15,0)).

    With `strict`, text that is not a number fails the job, whatever the session's
    ANSI setting; otherwise it becomes NULL.
    """
    parsed = amount_text(value).try_cast(kind)
    if not strict:
        return parsed
    return F.when(
        value.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("order amount is not a number: "), value)).cast(kind),
    ).otherwise(parsed)
