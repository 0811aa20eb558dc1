"""Column expressions shared by the operators: dates, names and match keys."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.rules import DEFAULT_BIRTH_DATE


def local_start(date_start: Column | str) -> Column:
    """Local wall-clock start from feed text like 2026-10-02T19:30:00-04:00, offset dropped."""
    text = F.substring(F.col(date_start) if isinstance(date_start, str) else date_start, 1, 19)
    return text.try_cast("timestamp_ntz")


def utc_start(date_start: Column | str) -> Column:
    """The instant of the start, using the UTC offset written in the feed text."""
    col = F.col(date_start) if isinstance(date_start, str) else date_start
    return col.try_cast("timestamp")


def local_day(date_start: Column | str) -> Column:
    """Calendar day written in the feed text: a late-evening start stays on its own day."""
    col = F.col(date_start) if isinstance(date_start, str) else date_start
    return F.to_date(local_start(col))


def birth_date(text: Column | str) -> Column:
    """'' becomes the default date, a valid YYYY-MM-DD becomes that date, anything else null."""
    col = F.col(text) if isinstance(text, str) else text
    valid = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return (F.when(col == "", F.lit(DEFAULT_BIRTH_DATE).cast("date"))
            .when(valid, col.try_cast("date")))


def valid_birth_date_text(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return col.isNull() | (col == "") | birth_date(col).isNotNull()


def full_name(first: Column | str, last: Column | str) -> Column:
    """'first last'; null when either part is null."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def player_name_key(name: Column | str) -> Column:
    """Salary-side player key: lower case with every period removed, not trimmed."""
    col = F.col(name) if isinstance(name, str) else name
    return F.replace(F.lower(col), F.lit("."), F.lit(""))


@cache
def _base_letters() -> tuple[str, str]:
    """Letters with marks and the letters below them, by canonical decomposition.

    Composed Hangul syllables stay as they are: they consist of several letters.
    """
    accented, plain = [], []
    for c in map(chr, range(128, sys.maxunicode + 1)):
        if unicodedata.decomposition(c)[:1] not in ("", "<"):
            letters = [x for x in unicodedata.normalize("NFD", c) if unicodedata.category(x)[0] in "LN"]
            if len(letters) == 1:
                accented.append(c)
                plain.append(letters[0])
    return "".join(accented), "".join(plain)


def plain_name(name: Column | str) -> Column:
    """A name without accents, punctuation and surplus white space, in lower case."""
    col = F.col(name) if isinstance(name, str) else name
    letters = F.lower(F.translate(col, *_base_letters()))
    kept = F.regexp_replace(letters, r"[^\p{L}\p{Nd}\p{IsWhite_Space}]", "")
    return F.trim(F.regexp_replace(kept, r"\p{IsWhite_Space}+", " "))


def team_code_key(code: Column | str) -> Column:
    col = F.col(code) if isinstance(code, str) else code
    return F.upper(col)


def defense_name_key(name: Column | str) -> Column:
    """Salary-side defense key: leading and trailing spaces removed, case kept."""
    col = F.col(name) if isinstance(name, str) else name
    return F.trim(col)
