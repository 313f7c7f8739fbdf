"""Jobs: each takes a SparkSession and a snapshot folder and returns a DataFrame.

The check SQL beside a job (``<name>.sql``) states the same result for DuckDB over the
same tables; the tests compare the two. A search in the SQL is written ``SEARCH(columns)``
(keyword search) or ``PICK()`` (member picker) and filled in for the search text, so that
the same statement covers the listing with and without a search.
"""

from __future__ import annotations

import re
from importlib import resources

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def like_predicate(q: str | None, columns: list[str]) -> str:
    """SQL ``LIKE '%q%'`` over the columns with only A-Z folded; TRUE for a blank search."""
    text = (q or "").strip()
    if not text:
        return "TRUE"
    pattern = _quoted("%" + text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER)) + "%")
    return "(" + " OR ".join(f"translate({c}, '{ASCII_UPPER}', '{ASCII_LOWER}') LIKE {pattern}" for c in columns) + ")"


def pick_predicate(q: str | None) -> str:
    """The member picker's literal, lower-cased substring test; TRUE for an empty search."""
    if not q:
        return "TRUE"
    text = "lower(concat_ws(' ', COALESCE(full_name_en, ''), COALESCE(full_name_ar, ''), COALESCE(phone, '')))"
    return f"strpos({text}, lower({_quoted(q)})) > 0"


def sql_text(name: str, q: str | None = None) -> str:
    """The check SQL stored beside the jobs under ``<name>.sql``, for search text ``q``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    text = re.sub(r"SEARCH\(([^)]*)\)", lambda m: like_predicate(q, [c.strip() for c in m.group(1).split(",")]), text)
    return text.replace("PICK()", pick_predicate(q))
