"""Sets of days as bits: a day's bit lies in one of the 64-day words that count from
1970.  Two years of days fit into twelve or thirteen longs, are merged with `bit_or`
and counted without listing them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64
_EPOCH = date(1970, 1, 1)


def words_of(ranges: Iterable[tuple[date, date]]) -> list[int]:
    """The words that hold the days of some ranges, both ends included."""
    ends = [((lo - _EPOCH).days // WORD, (hi - _EPOCH).days // WORD) for lo, hi in ranges]
    return sorted({word for lo, hi in ends for word in range(lo, hi + 1)})


def day_bits(day: Column, word: int) -> Column:
    """Aggregate: the bits of a group's days that lie in this word."""
    number = F.unix_date(day)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(WORD)))
    return F.coalesce(F.bit_or(F.when(F.floor(number / WORD) == word, bit)), F.lit(0).cast("long"))


def count_days(bits: dict[int, Column], lo: Column, hi: Column) -> Column:
    """How many days from day number `lo` to `hi` (since 1970, both included) are set in
    these words; none if a word is null."""
    ones = F.lit(-1).cast("long")

    def within(word: int, held: Column) -> Column:
        first, last = F.greatest(lo - word * WORD, F.lit(0)), F.least(hi - word * WORD, F.lit(WORD - 1))
        mask = F.call_function("shiftleft", ones, first).bitwiseAND(
            F.call_function("shiftrightunsigned", ones, WORD - 1 - last)
        )
        return F.when(first <= last, F.bit_count(F.coalesce(held, F.lit(0).cast("long")).bitwiseAND(mask))).otherwise(0)

    return reduce(lambda a, b: a + b, [within(*x) for x in bits.items()], F.lit(0))
