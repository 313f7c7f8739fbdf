"""Declared schemas, keys and defaults of the membership, attendance and survey tables.

Every table is read with an explicit ``StructType``; nothing is inferred. Ids are ``bigint``,
``sort_order`` is ``int``, ``created_at`` is a timestamp without zone and every other column
is text. Dates stored in text columns stay text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
STAMP = T.TimestampNTZType()


def _struct(*columns: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in columns])


# The 13 member text fields, in their stored order.
MEMBER_FIELDS = [
    "full_name_en", "full_name_ar", "phone", "email", "birth_date", "gender", "city",
    "current_status", "studied_where", "field_of_study", "work", "english_level", "notes",
]

# The 13 standard survey answer fields, in their significant order.
STANDARD_FIELDS = [
    "full_name", "phone", "birth_date", "gender", "city", "current_status",
    "university_school", "field_work", "english_level", "interest_reason",
    "attended_before", "learn_most", "heard_from",
]

EVENT_FIELDS = ["name", "event_date", "location", "event_type", "notes"]
SESSION_FIELDS = ["name", "session_date", "notes"]
FORM_FIELDS = ["title", "description", "source_link", "source_sheet_name", "source_notes"]

SCHEMAS: dict[str, T.StructType] = {
    "members": _struct(("id", LONG), *[(c, TEXT) for c in MEMBER_FIELDS], ("created_at", STAMP)),
    "org_events": _struct(("id", LONG), ("code", TEXT), *[(c, TEXT) for c in EVENT_FIELDS]),
    "event_sessions": _struct(
        ("id", LONG), ("event_id", LONG), *[(c, TEXT) for c in SESSION_FIELDS]
    ),
    "attendance": _struct(
        ("id", LONG), ("member_id", LONG), ("event_id", LONG), ("session_id", LONG),
        ("status", TEXT), ("notes", TEXT),
    ),
    "surveys": _struct(
        ("id", LONG), ("survey_name", TEXT), ("response_time", TEXT),
        *[(c, TEXT) for c in STANDARD_FIELDS], ("raw_answers", TEXT),
    ),
    "survey_forms": _struct(("id", LONG), *[(c, TEXT) for c in FORM_FIELDS], ("created_at", STAMP)),
    "survey_questions": _struct(
        ("id", LONG), ("survey_form_id", LONG), ("question_text", TEXT), ("field_key", TEXT),
        ("field_type", TEXT), ("sort_order", INT),
    ),
    "admins": _struct(
        ("id", LONG), ("username", TEXT), ("password_hash", TEXT), ("full_name", TEXT),
        ("role", TEXT), ("created_at", STAMP),
    ),
}

# Raw batches delivered to the jobs (at least once, so they may hold exact copies).
BATCH_SCHEMAS: dict[str, T.StructType] = {
    "form_submissions": _struct(
        ("submission_id", LONG), ("form_id", LONG), ("submitted_at", STAMP), ("received_at", STAMP)
    ),
    "form_answers": _struct(("submission_id", LONG), ("question_id", LONG), ("answer", TEXT)),
    "member_changes": _struct(
        ("seq", LONG), ("action", TEXT), ("member_id", LONG), *[(c, TEXT) for c in MEMBER_FIELDS],
        ("event_ids", T.ArrayType(LONG)), ("session_ids", T.ArrayType(LONG)),
        ("received_at", STAMP),
    ),
    "attendance_marks": _struct(
        ("seq", LONG), ("event_id", LONG), ("member_id", TEXT), ("session_id", TEXT),
        ("marked_at", STAMP), ("marked_by", TEXT),
    ),
}

# Parents before children: the order in which a snapshot is written.
WRITE_ORDER = [
    "admins", "members", "org_events", "event_sessions", "attendance", "surveys",
    "survey_forms", "survey_questions",
]

# Order of a table's rows in a written snapshot, so that one event's or form's rows lie together.
SORTED_BY: dict[str, list[str]] = {
    "attendance": ["event_id", "session_id", "member_id"],
    "event_sessions": ["event_id"],
    "survey_questions": ["survey_form_id"],
}

# Columns that single rows are looked up by in files sorted otherwise; these get Bloom filters.
LOOKED_UP_BY: dict[str, list[str]] = {"attendance": ["member_id"]}

# Columns that may not be NULL ('' is allowed).
REQUIRED: dict[str, list[str]] = {
    "members": ["id", "full_name_en"],
    "org_events": ["id", "name"],
    "event_sessions": ["id", "event_id", "name"],
    "attendance": ["id", "member_id", "event_id"],
    "surveys": ["id"],
    "survey_forms": ["id", "title"],
    "survey_questions": ["id", "survey_form_id", "question_text", "field_key"],
    "admins": ["id", "username", "password_hash"],
}

# Unique keys besides the id. A key holding NULL never collides with another.
UNIQUE_KEYS: dict[str, list[str]] = {
    "admins": ["username"],
    "org_events": ["code"],
    "attendance": ["member_id", "event_id", "session_id"],
}

# Foreign keys (child table, column, parent table); every one cascades on delete.
REFERENCES: list[tuple[str, str, str]] = [
    ("event_sessions", "event_id", "org_events"),
    ("attendance", "member_id", "members"),
    ("attendance", "event_id", "org_events"),
    ("attendance", "session_id", "event_sessions"),
    ("survey_questions", "survey_form_id", "survey_forms"),
]

# Column defaults applied when a column is absent from an inserted batch. ``None`` marks the
# creation time, which comes from the caller's ``now``.
DEFAULTS: dict[str, dict[str, object]] = {
    "attendance": {"status": "Present"},
    "admins": {"role": "admin", "created_at": None},
    "survey_questions": {"field_type": "text", "sort_order": 0},
    "members": {"created_at": None},
    "survey_forms": {"created_at": None},
}


class Tables:
    """An immutable bundle of the eight tables of one snapshot.

    A table may be given as a function that opens it; it is called when the table is first used, so
    a job opens only the tables that it reads.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        if set(tables) != set(SCHEMAS):
            raise TypeError(f"a snapshot has the tables {', '.join(SCHEMAS)}")
        self._tables = tables

    def get(self, name: str) -> DataFrame:
        table = self._tables[name]
        if not isinstance(table, DataFrame):
            table = self._tables[name] = table()
        return table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def names(self) -> list[str]:
        return list(SCHEMAS)

    def with_tables(self, **changed: DataFrame) -> Tables:
        return Tables(**{**self._tables, **changed})

    def edited(self, added: dict[str, DataFrame], removed: dict[str, DataFrame] | None = None) -> Tables:
        """The tables without the ``removed`` ids and with the ``added`` rows; both may name others too."""
        tables = {}
        for name in SCHEMAS:
            table = self._tables[name]
            if removed and name in removed:
                table = self.get(name).join(removed[name].select("id"), "id", "left_anti")
            if name in added:
                table = (table if isinstance(table, DataFrame) else self.get(name)).unionByName(conform(added[name], name))
            tables[name] = table
        return Tables(**tables)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a DataFrame to a table's declared columns, in declared order."""
    schema = SCHEMAS.get(table) or BATCH_SCHEMAS[table]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
