"""Personal data replaced by pseudonyms of the same format.

Card numbers, phone numbers, IP addresses, e-mail addresses, access tokens and
dates are found by pattern and validated; a keyed Feistel permutation then maps
each one to another value of its format.  Equal values get equal pseudonyms
everywhere, so records stay linked across documents, and whoever holds the key can
reverse them.  Numbers that fail validation (a 16-digit order number without a
card's check digit, 999.1.1.1) stay as they are.

Phone numbers and dates are linked across their spellings: +49 30 1234567 and
030 1234567 get the same new number, 1980-12-31, 31.12.1980 and 12/31/1980 the same
new day.  A date like 03/04/2020 is read day first.
"""

from __future__ import annotations

import bisect
import datetime
import functools
import hashlib
import re
import string
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
_GAP = "[ \u00a0./-]"
#: Words before a phone number, for formats that amounts share.
CUES = ("Tel ", "Tel. ", "Tel: ", "Phone ", "Phone: ", "Call ", "call ", "tel ", "tel. ", "tel: ", "phone ", "móvil ", "teléfono ")
_CUED = "|".join(f"(?<={re.escape(x)})" for x in CUES)
#: A unit or a noun after a number, and round millions: an amount.
_AMOUNT = r" 000 000| \d{3} \d{3} ?[A-Za-z\u00c0-\u024f%€$£]"
#: Numbers of a fixed length come first, so that they do not take in a number that follows.
PHONES = (
    rf"(?:\+|00)[17]{_GAP}?(?:\(\d{{3}}\)|\d{{3}}){_GAP}?\d{{3}}{_GAP}?\d{{4}}(?!\d)",
    rf"(?:\+|00)3[34]{_GAP}?(?:\(0\){_GAP}?)?[1-9](?:{_GAP}?\d){{8}}(?!\d)",
    rf"(?:\+|00)[1-9]\d{{0,2}}{_GAP}?(?:\(\d{{1,5}}\){_GAP}?)?\d(?:{_GAP}?\d){{4,11}}",
    rf"(?:1{_GAP})?(?:\(\d{{3}}\){_GAP}?|[1-9]\d\d{_GAP})\d{{3}}{_GAP}\d{{4}}",
    rf"0[1-9](?:{_GAP}\d\d){{4}}(?!\d)",
    rf"(?!\d\d/\d\d )(?:\(0[1-9]\d{{0,4}}\)|0[1-9]){_GAP}?\d(?:{_GAP}?\d){{5,9}}",
    rf"(?:{_CUED})[6-9]\d\d \d{{3}} \d{{3}}(?! ?\d)",
    rf"[6-9]\d\d(?:(?!{_AMOUNT}) \d{{3}} \d{{3}}| \d\d \d\d \d\d)(?! ?\d)",
)
#: Country codes of two digits; 1 and 7 have one, all others three.
_TWO_DIGITS = re.compile("2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")
#: In this order where two patterns start at the same place.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])[0-9a-f]{40}(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<!\d)(?<!\d[./-])(?:\d{4}(?P<a>[./-])\d{2}(?P=a)\d{2}|\d{1,2}(?P<b>[./-])\d{1,2}(?P=b)\d{4})(?!\d|-|[./]\d)",
    # Up to 15 digits after 00 are a phone number.
    "card": r"(?<![\d.+-])(?!00[1-9](?:[ -]?\d){,12}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?![\d-]|\.\d)",
    "phone": rf"(?<![\w+])(?<!\d[.,/-])(?:{'|'.join(PHONES)})(?!\d)",
}
_ANY = re.compile("|".join(f"(?P<{k}>{v})" for k, v in PATTERNS.items()), re.ASCII)
_CANDIDATE = re.compile("[0-9@]")
_DAYS = [
    datetime.date.fromordinal(x)
    for x in range(datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal())
]
#: Days that could be months are permuted among themselves, so that a pseudonym is read in the same order.
_EARLY, _LATE = [x for x in _DAYS if x.day <= 12], [x for x in _DAYS if x.day > 12]


def permute(value: int, size: int, key: bytes, tweak: str, *, back: bool = False) -> int:
    """A keyed permutation of 0..size-1: an unbalanced Feistel network over two
    digits of about sqrt(size), walked until the value falls into the range."""
    left = max(2, int(size**0.5))
    right = -(-size // left)
    halves = (left, right)
    while True:
        a, b = divmod(value, right)
        for i in range(ROUNDS)[:: -1 if back else 1]:
            turn = i % 2
            seen = b if turn == 0 else a
            digest = hashlib.blake2b(f"{tweak}:{size}:{i}:{seen}".encode(), key=key, digest_size=16).digest()
            shift = int.from_bytes(digest, "big") * (-1 if back else 1)
            if turn == 0:
                a = (a + shift) % halves[0]
            else:
                b = (b + shift) % halves[1]
        value = a * right + b
        if value < size:
            return value


def check_digit(payload: str) -> str:
    """The Luhn digit that makes payload + digit valid."""
    total = 0
    for i, c in enumerate(reversed(payload)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def _spell(number: int, alphabets: list[str]) -> str:
    out = []
    for letters in reversed(alphabets):
        number, at = divmod(number, len(letters))
        out.append(letters[at])
    return "".join(reversed(out))


def _permute_text(text: str, key: bytes, tweak: str, back: bool) -> str:
    """Permute letters among letters of their case and digits among digits; the
    other characters stay in place."""
    sets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    alphabets = [next((s for s in sets if c in s), c) for c in text]
    number, size = 0, 1
    for c, letters in zip(text, alphabets, strict=True):
        number, size = number * len(letters) + letters.index(c), size * len(letters)
    return _spell(permute(number, size, key, tweak, back=back), alphabets) if size > 1 else text


def _refill(pattern: str, digits: str) -> str:
    """`pattern` with its digits replaced, in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), pattern, flags=re.ASCII)


def _other_day(found: str, key: bytes, back: bool) -> str | None:
    """The pseudonym of a date, in its order and with its separators."""
    parts = re.split(r"([./-])", found)
    numbers = [int(x) for x in parts[::2]]
    order = "ymd" if len(parts[0]) == 4 else "mdy" if numbers[1] > 12 else "dmy"
    at = dict(zip(order, numbers, strict=True))
    try:
        day = datetime.date(at["y"], at["m"], at["d"])
    except ValueError:
        return None
    if not _DAYS[0] <= day <= _DAYS[-1]:
        return None
    days = _EARLY if day.day <= 12 else _LATE
    new = days[permute(bisect.bisect_left(days, day), len(days), key, "date", back=back)]
    width = min(len(x) for x in parts[::2])
    spelt = {"y": f"{new.year}", "m": f"{new.month:0{width}}", "d": f"{new.day:0{width}}"}
    return parts[1].join(spelt[x] for x in order)


def _other_phone(found: str, digits: str, key: bytes, back: bool) -> str | None:
    """The pseudonym of a phone number: country code and leading zero stay, the rest
    is permuted alike in all spellings."""
    if not 8 <= len(digits) <= 15:
        return None
    start = 0
    if found[0] == "+" or digits.startswith("00"):
        start = 0 if found[0] == "+" else 2
        start += 1 if digits[start] in "17" else 2 if _TWO_DIGITS.match(digits, start) else 3
    elif len(digits) == 11 and digits[0] == "1":
        start = 1
    start += digits[start] == "0"
    rest = digits[start:]
    unit = 10 ** (len(rest) - 1)
    # The first digit tells some national numbers from others and stays in its range.
    low, high = next(x for x in ((0, 1), (1, 6), (6, 10)) if int(rest[0]) < x[1])
    new = low * unit + permute(int(rest) - low * unit, (high - low) * unit, key, "phone", back=back)
    return _refill(found, digits[:start] + str(new).zfill(len(rest)))


def pseudonym(kind: str, found: str, key: bytes, *, back: bool = False) -> str | None:
    """The pseudonym of a value, or with `back` the value of a pseudonym; None if
    it is no valid value of its kind."""
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        payload = digits[:-1]
        if check_digit(payload) != digits[-1]:
            return None
        new = str(permute(int(payload), 10 ** len(payload), key, kind, back=back)).zfill(len(payload))
        return _refill(found, new + check_digit(new))
    if kind == "ip":
        octets = [int(x) for x in found.split(".")]
        if max(octets) > 255:
            return None
        number = permute(int.from_bytes(bytes(octets), "big"), 2**32, key, kind, back=back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        return _other_day(found, key, back)
    if kind == "phone":
        return _other_phone(found, digits, key, back)
    if kind == "secret":
        return format(permute(int(found, 16), 16 ** len(found), key, kind, back=back), f"0{len(found)}x")
    name, _, host = found.partition("@")
    host, _, domain = host.rpartition(".")
    return f"{_permute_text(name, key, 'name', back)}@{_permute_text(host, key, 'host', back)}.{domain}"


def pseudonymise(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's doc_id and text with its personal data replaced, and
    n_replaced (long), kinds (map of kind to count).

    One pass without a shuffle.  Null stays null, with nothing replaced; empty
    texts, repeated rows and rows without an id are kept like all others.
    """
    if not key:
        raise ValueError("a secret key is needed")

    def rewrite(batches):
        known = functools.lru_cache(100_000)(lambda kind, found: pseudonym(kind, found, key))
        for rows in batches:
            texts, kinds = [], []
            for value in rows[text]:
                count: Counter[str] = Counter()

                def replaced(m: re.Match, count: Counter[str] = count) -> str:
                    new = known(m.lastgroup, m[0])
                    if new is None:
                        return m[0]
                    count[m.lastgroup] += 1
                    return new

                if value is not None and _CANDIDATE.search(value):
                    value = _ANY.sub(replaced, value)
                texts.append(value)
                kinds.append(dict(count))
            yield pd.DataFrame(
                {
                    doc_id: rows[doc_id],
                    text: pd.Series(texts, dtype=object, index=rows.index),
                    "n_replaced": [sum(x.values()) for x in kinds],
                    "kinds": pd.Series(kinds, dtype=object, index=rows.index),
                }
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInPandas(
        rewrite, f"`{doc_id}` {kind}, `{text}` string, n_replaced long, kinds map<string,long>"
    )
