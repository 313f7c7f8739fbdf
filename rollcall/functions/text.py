"""Column expressions for searching and displaying text, all built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII letters: the only characters the search folds together (É and é stay different).
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Every character Python's str.strip() removes: the Unicode white space set.
UNICODE_SPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

FULL_EVENT = "Full event"

# Column sets that the searches match against.
PERSON_COLUMNS = ["full_name_en", "phone", "city", "work", "studied_where"]
DIRECTORY_COLUMNS = PERSON_COLUMNS + ["full_name_ar", "email", "birth_date", "field_of_study"]
SURVEY_COLUMNS = [
    "full_name", "phone", "city", "university_school", "field_work", "interest_reason",
    "learn_most", "heard_from",
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii(c: str | Column) -> Column:
    """Lower-cases A-Z only, leaving every other character as it is."""
    return F.translate(col(c), ASCII_UPPER, ASCII_LOWER)


def strip_text(c: str | Column) -> Column:
    """Removes leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.btrim(col(c), F.lit(UNICODE_SPACE))


def search_text(q: str | None) -> str:
    """The search text as typed, stripped of surrounding Unicode white space."""
    return (q or "").strip()


def like_pattern(q: str) -> str:
    """A ``%q%`` pattern in which ``%`` and ``_`` of ``q`` stay wildcards and nothing escapes.

    Spark's LIKE treats the backslash as its escape character, so each one is doubled to
    stand for itself.
    """
    folded = q.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))
    return "%" + folded.replace("\\", "\\\\") + "%"


def matches_any(q: str | None, columns: Iterable[str | Column]) -> Column | None:
    """True when any column matches ``LIKE '%q%'`` with A-Z folded; None for a blank search.

    NULL values never match. The caller skips the filter when this returns None, so a blank
    search adds nothing to the plan.
    """
    text = search_text(q)
    if not text:
        return None
    pattern = like_pattern(text)
    return reduce(lambda a, b: a | b, [fold_ascii(c).like(pattern) for c in columns])


def keyword_filter(df: DataFrame, q: str | None, columns: Iterable[str | Column]) -> DataFrame:
    cond = matches_any(q, columns)
    return df if cond is None else df.filter(cond)


def first_filled(*columns: str | Column, default: str | None = "") -> Column:
    """The first value that is neither NULL nor '', else ``default``."""
    values = [F.nullif(col(c), F.lit("")) for c in columns]
    if default is not None:
        values.append(F.lit(default))
    return F.coalesce(*values)


def work_or_field(work: str | Column = "work", field: str | Column = "field_of_study") -> Column:
    return first_filled(work, field)


def session_label(name: str | Column = "session_name") -> Column:
    """The session's name, or 'Full event' when it is NULL or ''."""
    return first_filled(name, default=FULL_EVENT)


def dash_if_missing(c: str | Column) -> Column:
    return first_filled(c, default="-")


def blank_to_empty(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))
