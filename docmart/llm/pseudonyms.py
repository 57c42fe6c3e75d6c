"""Personal data replaced by format-preserving pseudonyms.

A validated number, date or address is read as an integer within its own format and moved by a
keyed Feistel permutation of that format. The result is again a valid value of the same shape, the
same value gets the same pseudonym in every document, whatever its separators, and two values
never share one. Without the key the permutation can't be undone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
              "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
_CLASS = {c: (a, i) for a in _ALPHABETS for i, c in enumerate(a)}

_NUMBERS = re.compile(r"""
    (?<![\w.+-])(?:
      (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
    | (?P<card>\d{13,19}|\d{4}([ -])\d{4}\3\d{4}\3\d{4}|\d{4}[ -]\d{6}[ -]\d{5})
    | (?P<date>\d{4}-\d{2}-\d{2}|\d{1,2}([./])\d{1,2}\5\d{4})
    | (?P<social>\d{3}-\d{2}-\d{4})
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5})
    )(?!\w|[.-]\d)""", re.VERBOSE)
#: International calling codes of one and two digits; all others have three.
_COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_DAY_FIRST, _MONTH_FIRST = (2, 1, 0), (2, 0, 1)
_LOCAL = re.compile(r"[\w.+%-]{1,64}\Z")
_DOMAIN = re.compile(r"((?:[\w-]{1,63}\.)+)[A-Za-z]{2,24}")


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus it pass the Luhn test."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an international bank account number (remainder 98 - n mod 97)."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


class Pseudonyms:
    """Keyed permutations of value formats, and the search for such values in texts."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def permute(self, value: int, size: int, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        """A keyed permutation of the valid integers below ``size``: Feistel rounds over two halves,
        repeated until the result lies in the format again."""
        a = math.isqrt(max(0, size - 1)) + 1
        b = -(-size // a)
        while True:
            left, right = divmod(value, b)
            for i in range(ROUNDS):
                if i % 2:
                    right = (right + self._round(kind, size, i, left)) % b
                else:
                    left = (left + self._round(kind, size, i, right)) % a
            value = left * b + right
            if value < size and valid(value):
                return value

    def _round(self, kind: str, size: int, i: int, half: int) -> int:
        text = f"{kind}:{size}:{i}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=48).digest(), "big")

    def characters(self, text: str, kind: str) -> str:
        """Permutes the letters and digits of ``text`` together, each within its alphabet; other
        characters stay."""
        value, size, places = 0, 1, []
        for c in text:
            if c in _CLASS:
                alphabet, i = _CLASS[c]
                places.append(alphabet)
                value, size = value * len(alphabet) + i, size * len(alphabet)
        value, drawn = self.permute(value, size, kind), []
        for alphabet in reversed(places):
            value, i = divmod(value, len(alphabet))
            drawn.append(alphabet[i])
        return "".join(drawn.pop() if c in _CLASS else c for c in text)

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        body = self.characters(digits[:-1], "card")
        return _laid_out(text, body + luhn_digit(body))

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 != 1:
            return None
        account = self.characters(plain[4:], f"iban{plain[:2]}")
        return _laid_out(text, plain[:2] + iban_check(plain[:2], account) + account)

    def social(self, text: str) -> str | None:
        """A United States social security number with area, group and serial that can be issued."""
        valid = lambda n: n // 10**6 not in (0, 666) and n < 900 * 10**6 and n // 10**4 % 100 > 0 and n % 10**4 > 0
        number = int(text.replace("-", ""))
        return _laid_out(text, f"{self.permute(number, 10**9, 'social', valid):09d}") if valid(number) else None

    def ip(self, text: str) -> str | None:
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(bytes(octets), "big"), 1 << 32, "ip").to_bytes(4, "big")))

    def phone(self, text: str) -> str:
        """The country code stays; separators don't matter to the pseudonym."""
        digits = re.sub(r"\D", "", text)
        code = _COUNTRY_CODE.match(digits)[0] if text[0] == "+" else ""
        return _laid_out(text, code + self.characters(digits[len(code):], "phone"))

    def date(self, text: str) -> str | None:
        """A calendar day from 1900 to 2099; day-first unless only month-first is a date. The pseudonym is
        written so that it reads as one day in the same way, hence no two days share one."""
        sep = re.search(r"\D", text)[0]
        parts = text.split(sep)
        orders = ((0, 1, 2),) if sep == "-" else (_DAY_FIRST, _MONTH_FIRST)
        for order in orders:
            try:
                day = dt.date(*(int(parts[i]) for i in order)).toordinal() - _FIRST_DAY
            except ValueError:
                continue
            if not 0 <= day < _DAYS:
                return None
            moved = dt.date.fromordinal(_FIRST_DAY + self.permute(day, _DAYS, "date"))
            if order == _MONTH_FIRST and moved.day <= 12:
                order = _DAY_FIRST
            width = 2 if all(len(p) > 1 for p in parts) else 1
            values = dict(zip(order, (moved.year, moved.month, moved.day), strict=True))
            return sep.join(f"{values[i]:0{width}d}" for i in range(3))
        return None

    def replace(self, text: str | None) -> tuple[str | None, list[str]]:
        """The text with every validated value replaced, and the kinds of the values, in order."""
        kinds: list[str] = []

        def swap(m: re.Match) -> str:
            new = getattr(self, m.lastgroup)(m[0])
            kinds.extend([m.lastgroup] * (new is not None))
            return m[0] if new is None else new

        if text is None:
            return None, kinds
        if "@" in text:
            text = self._emails(text, kinds)
        return (_NUMBERS.sub(swap, text) if re.search(r"\d\d", text) else text), kinds

    def _emails(self, text: str, kinds: list[str]) -> str:
        out, at, done = [], text.find("@"), 0
        while at >= 0:
            local, domain = _LOCAL.search(text, max(done, at - 64), at), _DOMAIN.match(text, at + 1)
            if local and domain:
                out += [text[done:local.start()], self.characters(f"{local[0]}@{domain[1]}", "email")]
                kinds.append("email")
                done = domain.end(1)
            at = text.find("@", at + 1)
        return "".join([*out, text[done:]])


def _laid_out(pattern: str, characters: str) -> str:
    """``characters`` in place of the letters and digits of ``pattern``, whose separators stay."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def pseudonymized(text: Column, key: str) -> Column:
    """struct(text, kinds): the text with pseudonyms and the kind of each value replaced. A missing
    text stays missing; numbers that fail their format's check (a card's Luhn digit, an address
    part above 255) stay as they are."""
    names = Pseudonyms(key)

    @F.pandas_udf("text string, kinds array<string>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([names.replace(t) for t in texts], columns=["text", "kinds"], index=texts.index)

    return replace(text)
