"""Personal numbers replaced by pseudonyms of the same format.

A number or date that passes its format's check is read as an integer below the
number of all valid values.  A keyed Feistel network permutes these integers, and
the result is written back in the same format: a card number gives another valid
card number with the same grouping.  Under one key, equal values get equal
pseudonyms in all documents, and different values stay different.

NULL texts stay NULL.  Texts without personal data stay as they are.  Repeated
rows get equal results.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.sources.tables import read_table

KEY_CONF = "spark.revsift.pseudonym.key"
ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
# Days of the month that cannot be read as a month: a date with one has a single reading.
LATE_DAYS = [n for n in range(FIRST_DAY, LAST_DAY + 1) if date.fromordinal(n).day > 12]
LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Telephone numbers, those with a country code first.  Without one, three groups of three digits are
# left as they are: French and Spanish texts write amounts that way.
PHONES = [
    r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{3,4}){2}",
    r"\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,3}(?:[ .-]?\d\d){4}",  # +33 6 12 34 56 78
    r"\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,3}[ .-]?\d{3}(?:[ .-]?\d\d){2}",  # +34 91 234 56 78
    r"\+\d{1,3}[ .-]?\d{2,3}(?:[ .-]?\d\d){3}",  # +34 612 34 56 78
    r"\+\d{1,3}[ .-]?\d{3,4}[ .-]?\d{4}",
    r"\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}",
    r"\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}",
    r"0[1-9](?P<pair_gap>[ .-])\d\d(?:(?P=pair_gap)\d\d){3}",  # 06 12 34 56 78
    r"[6-9]\d\d(?: \d\d){3}",  # 612 34 56 78
]
# Personal data by kind.  Nothing word-like may stand on either side.
PATTERNS = {
    "email": r"[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "date": r"\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}",
    "phone": "|".join(PHONES),
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
}
PERSONAL = re.compile(r"(?<![\w+@])(?:" + "|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()) + r")(?![\w@])",
                      re.ASCII)


class Permutation:
    """A keyed permutation of the integers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _mask(self, purpose: str, step: int, half: int) -> int:
        data = f"{purpose}:{step}:{half}".encode()
        return int.from_bytes(blake2b(data, key=self.key, digest_size=32).digest())

    def __call__(self, value: int, size: int, purpose: str) -> int:
        """Where ``value`` goes among the integers below ``size``; each ``purpose`` has its own permutation."""
        width = isqrt(size - 1) + 1
        while True:  # the network permutes width * width values; those beyond the size go round again
            left, right = divmod(value, width)
            for step in range(ROUNDS):
                left, right = right, (left + self._mask(purpose, step, right)) % width
            value = left * width + right
            if value < size:
                return value


def check_digit(digits: str) -> str:
    """The Luhn digit that makes ``digits`` a valid card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced, in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in pattern)


def _card(found: str, permute: Permutation) -> str | None:
    digits = re.sub(r"\D", "", found)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    size = len(digits) - 1
    new = f"{permute(int(digits[:-1]), 10 ** size, f'card{size}'):0{size}}"
    return _refill(found, new + check_digit(new))


def _phone(found: str, permute: Permutation) -> str:
    """The country code stays."""
    start = re.match(r"\+\d{1,3}(?=\D)|", found).end()
    digits = re.sub(r"\D", "", found[start:])
    new = permute(int(digits), 10 ** len(digits), f"phone{len(digits)}")
    return found[:start] + _refill(found[start:], f"{new:0{len(digits)}}")


def _ip(found: str, permute: Permutation) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))


def _date(found: str, permute: Permutation) -> str | None:
    """Year first, or day first, or else month first; the new date is read in the same way as the old one."""
    numbers = [int(p) for p in re.split(r"\D", found)]
    year_first = found[4] == "-"
    month_first = not year_first and numbers[1] > 12
    year, month, day = numbers if year_first else (numbers[2], *(numbers[:2] if month_first else numbers[1::-1]))
    try:
        old = date(year, month, day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= old <= LAST_DAY:
        return None
    if month_first:
        new = date.fromordinal(LATE_DAYS[permute(bisect_left(LATE_DAYS, old), len(LATE_DAYS), "month-first date")])
        return new.strftime(f"%m{found[2]}%d{found[5]}%Y")
    new = date.fromordinal(FIRST_DAY + permute(old - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    return new.strftime("%Y-%m-%d" if year_first else f"%d{found[2]}%m{found[5]}%Y")


def _email(found: str, permute: Permutation) -> str:
    """Letters and digits of the local part change; its shape and the domain stay."""
    local, domain = found.split("@")
    bases = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in local]
    value, size = 0, 1
    for c, base in zip(local.lower(), bases):
        value = value * base + (int(c) if base == 10 else LETTERS.index(c) if base == 26 else 0)
        size *= base
    value, new = permute(value, size, "email" + "".join(map(str, bases))), []
    for c, base in zip(reversed(local), reversed(bases)):
        value, digit = divmod(value, base)
        new.append(c if base == 1 else str(digit) if base == 10 else LETTERS[digit].upper() if c.isupper() else LETTERS[digit])
    return "".join(reversed(new)) + "@" + domain


REPLACE: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": _email, "date": _date, "ip": _ip, "phone": _phone, "card": _card}


def pseudonymise(text: str, permute: Permutation) -> tuple[str, int]:
    """``text`` with its personal data replaced, and how many places that were."""
    n = 0

    def replace(m: re.Match) -> str:
        nonlocal n
        new = REPLACE[m.lastgroup](m[0], permute)
        n += new is not None
        return m[0] if new is None else new

    return PERSONAL.sub(replace, text), n


def with_pseudonyms(text: Column, key: bytes) -> Column:
    """A text column as ``(text, n_replaced)`` with its personal data replaced."""
    @F.pandas_udf("text string, n_replaced bigint")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        permute = Permutation(key)
        for texts in batches:
            rows = [(None, 0) if t is None else pseudonymise(t, permute) for t in texts]
            yield pd.DataFrame(rows, columns=["text", "n_replaced"])

    return replaced(text)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    The key is the session setting ``spark.revsift.pseudonym.key``.  Without
    one, every call draws its own key, so nobody can undo the pseudonyms.
    """
    configured = spark.conf.get(KEY_CONF, None)
    key = blake2b(configured.encode()).digest() if configured else secrets.token_bytes(64)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", with_pseudonyms(docs["text"], key).alias("new")).select("doc_id", "new.*")
