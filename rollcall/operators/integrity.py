"""Integrity rules of the snapshot as data-quality jobs: required columns, unique keys,
references, defaults and admission of new rows.

The database that exported the tables enforced these rules row by row; here each rule is a
join or an aggregate over whole tables. Wherever a rule meets a hot key (a popular event,
a very active member) the rows are first reduced to their distinct key values, so the join
that follows sees one row per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.joins import brought_together, is_small
from rollcall.schema import DEFAULTS, REFERENCES, REQUIRED, SCHEMAS, UNIQUE_KEYS, Tables
from rollcall.session import cut_lineage

QUARANTINE_COLUMNS = ["table_name", "row_id", "rule", "column_name"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violation(rows: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col("id").cast("long").alias("row_id"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
    )


def check_required(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """One row per row and required column holding NULL; '' passes.

    Each table is scanned once: the names of its NULL required columns are gathered into an
    array and exploded.
    """
    out = []
    for table in tables or list(REQUIRED):
        columns = REQUIRED[table]
        missing = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
        )
        rows = t.get(table).filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
        out.append(
            rows.select(
                F.lit(table).alias("table_name"),
                F.col("id").cast("long").alias("row_id"),
                F.lit("required").alias("rule"),
                F.explode(missing).alias("column_name"),
            )
        )
    return _union(out)


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose unique key equals that of a row with a lower id; NULL keys never collide.

    The table is read once and sorted by key, so the rows of a key are only counted in passing.
    """
    complete = brought_together(df, key).filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    place = F.rank().over(Window.partitionBy(*key).orderBy("id"))
    return complete.withColumn("__place", place).filter("__place > 1").drop("__place")


def check_unique(t: Tables, tables: list[str] | None = None) -> DataFrame:
    out = []
    for table in tables or list(UNIQUE_KEYS):
        key = UNIQUE_KEYS[table]
        out.append(_violation(duplicate_keys(t.get(table), key), table, "duplicate_key", key[0]))
    return _union(out)


def _references(table: str) -> Column:
    """The foreign keys of a row as an array of (column_name, parent, ref)."""
    return F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), F.col(column).alias("ref"))
        for child, column, parent in REFERENCES if child == table
    ])


def broken_references(t: Tables, table: str) -> DataFrame:
    """(id, column_name) for each non-NULL foreign key of a row that names no parent.

    One pass gathers the distinct parents that any of the keys names. Those that don't exist are
    usually few, and a second pass finds the rows that name them; these few are sent to the rows, which stay in place.
    """
    named = t.get(table).select("id", F.inline(_references(table))).filter("ref is not null")
    parents = _union([
        t.get(parent).select(F.lit(parent).alias("parent"), F.col("id").alias("ref"))
        for parent in sorted({parent for child, _, parent in REFERENCES if child == table})
    ])
    missing = cut_lineage(named.select("parent", "ref").distinct().join(parents, ["parent", "ref"], "left_anti"))
    return named.join(F.broadcast(missing) if is_small(missing) else missing, ["parent", "ref"], "left_semi").select("id", "column_name")


def check_references(t: Tables) -> DataFrame:
    """One row per child row and foreign key naming a missing parent, over all five keys."""
    children = list(dict.fromkeys(child for child, _, _ in REFERENCES))
    return _union([
        broken_references(t, child).select(
            F.lit(child).alias("table_name"), F.col("id").cast("long").alias("row_id"),
            F.lit("broken_reference").alias("rule"), "column_name")
        for child in children
    ])


def _own_rules(t: Tables, table: str) -> DataFrame:
    """What ``check_required`` and ``check_unique`` find in one table, in a single pass."""
    rows, key = t.get(table), UNIQUE_KEYS.get(table)
    rules = [F.when(F.col(c).isNull(), F.struct(F.lit("required").alias("rule"), F.lit(c).alias("column_name")))
             for c in REQUIRED[table]]
    if key is not None:
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        rows = brought_together(rows, key).withColumn("__place", F.rank().over(Window.partitionBy(*key).orderBy("id")))
        rules.append(F.when(complete & (F.col("__place") > 1), F.struct(
            F.lit("duplicate_key").alias("rule"), F.lit(key[0]).alias("column_name"))))
    found = F.inline(F.array_compact(F.array(*rules)))
    return rows.select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("row_id"), found)


def quarantine(t: Tables) -> DataFrame:
    """Every violating row with its rule and column; a row breaking two rules appears twice."""
    return _union([*[_own_rules(t, table) for table in REQUIRED], check_references(t)])


def without_quarantined(t: Tables, violations: DataFrame) -> Tables:
    """The tables with every quarantined row (by table and id) removed."""
    changed = {}
    for table in SCHEMAS:
        bad = violations.filter(F.col("table_name") == table).select(F.col("row_id").alias("id")).distinct()
        changed[table] = t.get(table).filter(F.col("id").isNotNull()).join(bad, "id", "left_anti")
    return t.with_tables(**changed)


AUDITED = ["members", "org_events", "event_sessions", "attendance", "survey_forms", "survey_questions", "admins"]


def integrity_audit(t: Tables) -> DataFrame:
    """Per table and applicable rule, the number of rows breaking it (0 when none).

    A row counts once per rule however many of its columns break it.
    """
    counts = []
    for table in AUDITED:
        df, none = t.get(table), F.lit(0).cast("long")
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[table]])
        key = UNIQUE_KEYS.get(table)
        required = F.count_if(missing).alias("required")
        if key is None:
            found = df.agg(required, none.alias("repeated"))
        else:
            # Of the rows of a complete key all but one are too many.
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            keys = brought_together(df, key).groupBy(*key).agg(required, F.when(complete, F.count(F.lit(1)) - 1).otherwise(0).alias("repeated"))
            found = keys.agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("required", "repeated")])
        rules = [F.struct(F.lit("required").alias("rule"), F.col("required").alias("violations"))]
        if key is not None:
            rules.append(F.struct(F.lit("duplicate_key").alias("rule"), F.col("repeated").alias("violations")))
        counts.append(found.select(F.lit(table).alias("table_name"), F.inline(F.array(*rules))))
        if any(child == table for child, _, _ in REFERENCES):
            # A row breaking several references counts once; ids are unique per table.
            counts.append(broken_references(t, table).agg(F.count_distinct("id").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit("broken_reference").alias("rule"), "violations"))
    return _union(counts).withColumn("violations", F.col("violations").cast("long"))


def mismatched_session_events(t: Tables) -> DataFrame:
    """Attendance rows whose existing session belongs to another event than the row's."""
    sessions = t.event_sessions.select(F.col("id").alias("session_id"), F.col("event_id").alias("session_event_id"))
    return (
        t.attendance.filter(F.col("session_id").isNotNull())
        .join(sessions, "session_id")
        .filter(F.col("session_event_id") != F.col("event_id"))
        .select(F.col("id").alias("attendance_id"), "member_id", "event_id", "session_id", "session_event_id")
    )


def repeated_full_event_rows(t: Tables) -> DataFrame:
    """(member, event) pairs recorded two or more times as whole-event attendance.

    Pairs are counted first; only repeated pairs have their ids collected.
    """
    full = t.attendance.filter(F.col("session_id").isNull()).select("id", "member_id", "event_id")
    repeated = (
        full.groupBy("member_id", "event_id").agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") >= 2)
    )
    rows = full.join(repeated.select("member_id", "event_id"), ["member_id", "event_id"], "left_semi")
    return rows.groupBy("member_id", "event_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_list("id")).alias("attendance_ids"),
    )


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime | Column | None = None) -> DataFrame:
    """Fills columns absent from ``rows`` with the table's defaults; explicit NULLs stay.

    Creation times take ``now`` (the current timestamp when not given). The result has the
    table's declared columns, in order; other absent columns are NULL.
    """
    schema = SCHEMAS[table]
    if now is None:
        stamp = F.current_timestamp().cast("timestamp_ntz")
    elif isinstance(now, Column):
        stamp = now
    else:
        stamp = F.lit(now).cast("timestamp_ntz")
    present = set(rows.columns)
    columns = []
    for field in schema.fields:
        if field.name in present:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        if field.name in DEFAULTS.get(table, {}):
            value = DEFAULTS[table][field.name]
            filled = stamp if value is None else F.lit(value)
        else:
            filled = F.lit(None)
        columns.append(filled.cast(field.dataType).alias(field.name))
    extra = [c for c in rows.columns if c not in {f.name for f in schema.fields}]
    return rows.select(*columns, *extra)


@dataclass(frozen=True)
class Admission:
    """New rows split by whether their unique key is new to the table and the batch."""

    admitted: DataFrame
    refused: DataFrame
    flagged: DataFrame


def insert_unique(target: DataFrame, rows: DataFrame, key: list[str], order: str = "seq") -> Admission:
    """Admits a row only when its key is new to ``target`` and to earlier admitted rows.

    Comparison is exact and a key with a NULL part never collides. Since a key refused
    because of the table is refused for every later row too, a row is admitted exactly when
    its key is absent from the table and it is the first of the batch (by ``order``) to
    carry it. The first per key is an aggregate, so a repeated key is never gathered whole.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    keyed = rows.filter(complete)
    # Only table keys that the batch carries matter; a small batch is broadcast into the scan.
    existing = (
        target.select(*key).filter(complete)
        .join(keyed.select(*key).distinct(), key, "left_semi")
        .distinct()
        .withColumn("__taken", F.lit(True))
    )
    firsts = keyed.groupBy(*key).agg(F.min(order).alias("__first"))
    checked = (
        rows.join(firsts, key, "left")
        .join(existing, key, "left")
        .withColumn(
            "admitted",
            (~complete) | (F.col("__taken").isNull() & (F.col(order) == F.col("__first"))),
        )
        .withColumn(
            "reason",
            F.when(F.col("admitted"), F.lit(None).cast("string"))
            .when(F.col("__taken"), F.lit("key_in_table"))
            .otherwise(F.lit("key_repeated_in_batch")),
        )
        .drop("__first", "__taken")
    )
    return Admission(
        admitted=checked.filter("admitted").drop("admitted", "reason"),
        refused=checked.filter(~F.col("admitted")).drop("admitted"),
        flagged=checked,
    )
