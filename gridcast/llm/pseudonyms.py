"""Keyed pseudonyms for personal numbers, addresses and dates that keep their format.

Each value is read as an integer below the number of valid values of its format and moved by a keyed
Feistel permutation of exactly that range. So valid values stay valid, different values stay
different, and the same value gets the same pseudonym in every document.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridcast.llm.text import text_bytes

ROUNDS = 8
KEY_SETTING = "spark.gridcast.pseudonyms.key"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # up to 2099-12-31
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December")
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "".join(map(chr, range(0xDF, 0x100))).replace("÷", ""), "".join(map(chr, range(0xC0, 0xDF))).replace("×", ""))
_PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
NAME_PIECE = 64     # an e-mail name has at most 64 characters


@lru_cache(maxsize=None)
def _neighbours(block: int, category: str) -> str:
    """The characters of one category among 128 code points; each script fills blocks of its own."""
    return "".join(c for c in map(chr, range(block << 7, (block + 1) << 7)) if unicodedata.category(c) == category)


def _place(c: str) -> tuple[str, int] | None:
    """The alphabet of a letter or digit of any script, and its index there."""
    if c in _PLACE or not c.isalnum():
        return _PLACE.get(c)
    alphabet = _neighbours(ord(c) >> 7, unicodedata.category(c))
    return alphabet, alphabet.index(c)


class Permutation:
    """A keyed permutation of the integers below n that leaves no value in place (for n > 1)."""

    def __init__(self, key: bytes) -> None:
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, value: int, part: int, tweak: str, bits: int) -> int:
        data = f"{tweak}|{part}|{value}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest()) & ((1 << bits) - 1)

    def _walk(self, x: int, n: int, tweak: str, backwards: bool) -> int:
        """Feistel rounds over the smallest even number of bits that holds n, repeated until below n."""
        half = max(1, ((n - 1).bit_length() + 1) // 2)
        while True:
            left, right = x >> half, x & ((1 << half) - 1)
            for i in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
                if backwards:
                    left, right = right ^ self._mix(left, i, tweak, half), left
                else:
                    left, right = right, left ^ self._mix(right, i, tweak, half)
            x = left << half | right
            if x < n:
                return x

    def __call__(self, x: int, n: int, tweak: str) -> int:
        if n < 2:
            return x
        tweak = f"{tweak}|{n}"
        step = 1 + self._mix(n, ROUNDS, tweak, 128) % (n - 1)
        return self._walk((self._walk(x, n, tweak, False) + step) % n, n, tweak, True)

    def characters(self, value: str, tweak: str, first: int = 0) -> str:
        """Permutes all letters and digits from index `first` on, each within its alphabet; the rest stays."""
        places = [(i, *place) for i, c in enumerate(value) if i >= first and (place := _place(c))]
        x, n = 0, 1
        for _, alphabet, digit in places:
            x, n = x * len(alphabet) + digit, n * len(alphabet)
        x = self(x, n, f"{tweak}|{','.join(str(len(a)) for _, a, _ in places)}")
        out = list(value)
        for i, alphabet, _ in reversed(places):
            x, digit = divmod(x, len(alphabet))
            out[i] = alphabet[digit]
        return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits on a payment card."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(body: str, country: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02d}"


# Characters of an IBAN by country.
IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}.items() for country in countries.split()}
# Country codes of phone numbers by the number of digits that follow.
PHONE_CODES = {8: "45|47|65", 9: "27|31|33|34|41|48|61|351|420|421", 10: "1|7|20|30|44|52|90|91", 11: "86"}


def _refill(shape: str, value: str) -> str:
    """`value` with the spaces and hyphens of `shape`."""
    it = iter(value)
    return "".join(c if c in " -" else next(it) for c in shape)


def _card(found: re.Match, p: Permutation) -> str:
    digits = re.sub("[ -]", "", found[0])
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return found[0]
    body = p.characters(digits[:-1], "card")
    return _refill(found[0], body + luhn_digit(body))


def _iban(found: re.Match, p: Permutation) -> str:
    value = found[0].replace(" ", "")
    country, check, body = value[:2], value[2:4], value[4:]
    if not 15 <= len(value) <= 34 or _iban_check(body, country) != check:
        return found[0]
    body = p.characters(body, "iban" + country)
    return _refill(found[0], country + _iban_check(body, country) + body)


def _country_iban(found: re.Match, p: Permutation) -> str:
    """Only values as long as their country's IBANs are."""
    return _iban(found, p) if len(found[0].replace(" ", "")) == IBAN_LENGTHS.get(found[0][:2]) else found[0]


def _phone(found: re.Match, p: Permutation) -> str:
    """Keeps the country code; a number has 7 to 15 digits in all."""
    digits = sum(c.isdigit() for c in found[0])
    if not 7 <= digits <= 15:
        return found[0]
    code = len(found[1] or "")
    local = re.sub(r"\D", "", found[0][code:])
    local = iter(p.characters(local, "phone" + re.sub(r"\D", "", found[1] or "")))
    return found[0][:code] + "".join(next(local) if c.isdigit() else c for c in found[0][code:])


def _address(found: re.Match, p: Permutation) -> str:
    parts = [int(x) for x in found[0].split(".")]
    if max(parts) > 255:
        return found[0]
    return ".".join(map(str, p(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))


def _social(found: re.Match, p: Permutation) -> str:
    """US social security numbers: area 001-899 without 666, group 01-99, serial 0001-9999."""
    area, group, serial = map(int, found[0].split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return found[0]
    x = p(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, "ssn")
    x, serial = divmod(x, 9999)
    area, group = divmod(x, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _moved_day(year: int, month: int, day: int, p: Permutation) -> dt.date | None:
    try:
        x = dt.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    return dt.date.fromordinal(p(x, DAYS, "date") + FIRST_DAY) if 0 <= x < DAYS else None


def _iso_date(found: re.Match, p: Permutation) -> str:
    new = _moved_day(int(found[1]), int(found[3]), int(found[4]), p)
    return f"{new.year}{found[2]}{new.month:02d}{found[2]}{new.day:02d}" if new else found[0]


def _short_date(found: re.Match, p: Permutation) -> str:
    """Day first, unless only month first is a date."""
    a, b, year = int(found[1]), int(found[3]), int(found[4])
    day_first = b <= 12
    new = _moved_day(year, b if day_first else a, a if day_first else b, p)
    if not new:
        return found[0]
    # A date written month first needs a day above 12 to stay readable as such.
    while not day_first and new.day <= 12:
        new = _moved_day(new.year, new.month, new.day, p)
    first, second = (new.day, new.month) if day_first else (new.month, new.day)
    return f"{first:02d}{found[2]}{second:02d}{found[2]}{new.year}"


def _named_date(found: re.Match, p: Permutation) -> str:
    day_first = found[1] is not None
    day, month, year = (found[1], found[2], found[3]) if day_first else (found[5], found[4], found[6])
    new = _moved_day(int(year), MONTHS.index(month) + 1, int(day), p)
    if not new:
        return found[0]
    name = MONTHS[new.month - 1]
    return f"{new.day} {name} {new.year}" if day_first else f"{name} {new.day}, {new.year}"


Finding = tuple[int, int, str]      # start, end and pseudonym of a value
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
# Cards in one piece or in the usual groups that do not begin like a year.
_CARD = re.compile(r"(?<![\w+])(?:(?!19|20)\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})|(?<!\d[.-])\d{13,19})(?!\w)")


def _emails(text: str, p: Permutation) -> list[Finding]:
    """Names are read backwards from the at sign, so long runs of letters without one cost nothing."""
    out: list[Finding] = []
    for found in _DOMAIN.finditer(text):
        start, least = found.start(), out[-1][1] if out else 0
        while start > least and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
            start -= 1
        name = text[start:found.start()]
        new = "".join(p.characters(name[i:i + NAME_PIECE], "email") for i in range(0, len(name), NAME_PIECE))
        if new != name:
            out.append((start, found.end(), new + found[0]))
    return out


def _cards(text: str, p: Permutation) -> list[Finding]:
    """Cards in the usual groups, also in long rows of numbers.

    Where valid readings overlap, those that together have the most digits count, and then those of the large
    issuers. Digits that only the other readings have are hidden as well, so no possible card stays readable. Only
    readings that begin with 0 or 1, as hardly any card does, have to give way.
    """
    valid, at = [], 0
    while found := _CARD.search(text, at):
        at = found.start() + 1
        new = _card(found, p)
        if new != found[0]:
            valid.append((found.start(), found.end(), new))
    valid.sort(key=lambda v: v[1])
    ends, best = [v[1] for v in valid], [(0, 0)]
    before = [bisect_right(ends, v[0]) for v in valid]
    gains = [(sum(c.isdigit() for c in v[2]), text[v[0]] in "3456" or "22" <= text[v[0]:v[0] + 2] <= "27") for v in valid]
    for i, (digits, known) in enumerate(gains):
        best.append(max(best[i], (best[before[i]][0] + digits, best[before[i]][1] + known)))
    chosen, i = [], len(valid)
    while i:
        if best[i] == best[i - 1]:
            i -= 1
        else:
            chosen.append(valid[i - 1])
            i = before[i - 1]
    covered = {i for a, b, _ in chosen for i in range(a, b)}
    rest = {i for a, b, _ in valid if text[a] not in "01" for i in range(a, b) if text[i].isdigit()} - covered
    for start in sorted(i for i in rest if i - 1 not in rest):
        end = start + 1
        while end in rest:
            end += 1
        chosen.append((start, end, p.characters(text[start:end], "digits")))
    return sorted(chosen)


def _values(pattern: re.Pattern, change: Callable[[re.Match, Permutation], str], text: str, p: Permutation,
            open_ended: bool = False) -> list[Finding]:
    """Values of one form. Where `change` refuses a match, search goes on from the next character."""
    out, at = [], 0
    while found := pattern.search(text, at):
        at = found.start() + 1
        for reading in _readings(pattern, text, found) if open_ended else (found,):
            new = change(reading, p)
            if new != reading[0]:
                at = reading.end()
                out.append((reading.start(), at, new))
                break
    return out


def _readings(pattern: re.Pattern, text: str, found: re.Match) -> Iterator[re.Match]:
    """The match and the shorter ones from its start that end with a group; longest first."""
    yield found
    start = found.start()
    for end in range(found.end() - 1, start, -1):
        if text[end - 1].isalnum() and text[end] in " .-" and (shorter := pattern.fullmatch(text, start, end)):
            yield shorter


_MONTH = "(" + "|".join(MONTHS) + ")"
_IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?!\w)"


def _form(pattern: str, change: Callable[[re.Match, Permutation], str]) -> Callable[[str, Permutation], list[Finding]]:
    """A finder of the values that match a pattern; IBANs and phone numbers vary in length."""
    return partial(_values, re.compile(pattern), change, open_ended=change in (_iban, _country_iban, _phone))


# Forms that tell where a value ends come before those that could run on into the next number.
FORMS: tuple[Callable[[str, Permutation], list[Finding]], ...] = (
    _emails,
    _form(_IBAN, _country_iban),
    _form(_IBAN, _iban),
    _form(r"(?<![\w.-])(\d{4})([-/.])(\d\d)\2(\d\d)(?![\w-])", _iso_date),
    _form(r"(?<![\w.-])(\d\d?)([-/.])(\d\d?)\2((?:19|20)\d\d)(?![\w-])", _short_date),
    _form(rf"(?<!\w)(?:(\d\d?) {_MONTH} (\d{{4}})|{_MONTH} (\d\d?), (\d{{4}}))(?!\w)", _named_date),
    _form(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    _form(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    *(_form(rf"(\+(?<![\w+]\+)(?:{codes}))(?:[ .-]?\(?\d\)?){{{n}}}(?!\w)", _phone) for n, codes in PHONE_CODES.items()),
    _form(r"(?<![\w+])(?<!\d[.-])(?:(\+\d{1,3})[ .-]?\(\d{3}\) ?\d{3}[ .-]\d{4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
          r"|\d{3}[.-]\d{3}[.-]\d{4})(?![\w]|[.-]\d)", _phone),
    _cards,
    # In other groups only when no further number follows or precedes: long rows of numbers always hold some valid digits.
    _form(r"(?<![\w+])(?<!\d[ -])\d(?:[ -]?\d){12,18}(?!\w|[ -]\d)", _card),
    _form(r"(?<![\w+])(?:(\+\d{1,3})[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
          r"|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)", _phone),
)


def pseudonymized(text: str, permutation: Permutation) -> tuple[str, int]:
    """(the text with pseudonyms, number of values replaced). Values never overlap: earlier kinds win.

    Replaced values are blanked out for the kinds that follow, so a value next to them is read on its own.
    """
    taken: list[Finding] = []
    rest = text
    for values in FORMS:
        found = values(rest, permutation)
        taken += found
        if found:
            pieces, at = [], 0
            for a, b, _ in found:
                pieces += (rest[at:a], "\0" * (b - a))
                at = b
            rest = "".join([*pieces, rest[at:]])
    out, at = [], 0
    for a, b, new in sorted(taken):
        out += (text[at:a], new)
        at = b
    return "".join([*out, text[at:]]), len(taken)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count_name: str = "replaced_values") -> DataFrame:
    """Replaces personal values in a text column and adds their number.

    Covers e-mail names, IP addresses, phone numbers, payment cards and IBANs with right check digits,
    US social security numbers and full dates. Numbers that fail their validation stay, and so does all
    other text. Null and empty texts stay as they are; all other columns are kept.
    """
    schema = StructType([*docs.schema, StructField(count_name, LongType())])
    names = schema.names
    index = docs.columns.index(text)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = Permutation(key.encode())
        for batch in batches:
            data, offsets = text_bytes(batch.column(index))
            # Only texts with a digit or an at sign can hold a value.
            marks = np.flatnonzero(((data >= 48) & (data <= 57)) | (data == 64))
            rows = np.unique(np.searchsorted(offsets, marks, "right") - 1)
            column, counts = batch.column(index), np.zeros(batch.num_rows, dtype=np.int64)
            changed: dict[int, str] = {}
            for i in rows.tolist():
                new, n = pseudonymized(column[i].as_py(), permutation)
                if n:
                    changed[i], counts[i] = new, n
            if changed:
                mask = np.zeros(batch.num_rows, dtype=bool)
                mask[list(changed)] = True
                column = pc.replace_with_mask(column, pa.array(mask), pa.array(list(changed.values()), column.type))
            columns = [column if i == index else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=names)

    return docs.mapInArrow(replace, schema)


def secret_key(spark: SparkSession) -> str:
    """The key of a deployment; the default only serves trials."""
    return spark.conf.get(KEY_SETTING, "trial key, not secret")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymize(docs, secret_key(spark)).withColumn("n_chars", F.length("text").cast("long"))
