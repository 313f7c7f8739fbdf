"""Jobs applying the snapshot's raw batches: check-ins and member edits.

Each job reads the snapshot at ``location`` and its batch, and returns what it stored. It updates the
snapshot that ``into`` or ``output`` names: ``location`` itself, or a new one that continues it. By
default that is a fresh folder under the shared checkpoint folder. Only new, changed and removed rows
are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import changes, duplicates
from rollcall.plans.deliveries import store_change, store_once
from rollcall.schema import MEMBER_FIELDS, Tables
from rollcall.session import fresh_folder
from rollcall.sources.tables import load_tables, read_batch, table_path, write_tables
from rollcall.sources.updates import continued, history, update_rows


def record_attendance_marks(spark: SparkSession, location: str, into: str | None = None, marks: DataFrame | None = None) -> DataFrame:
    """Adds check-ins (by default the snapshot's) to attendance; returns the added rows.

    Refused and ignored marks are stored as ``rejected_marks`` and ``ignored_marks``. A check-in that
    an earlier delivery stored is passed over.
    """
    marks = read_batch(spark, location, "attendance_marks") if marks is None else marks

    def work(t: Tables, new: DataFrame) -> dict[str, DataFrame]:
        change = changes.record_attendance(t, new)
        return {"attendance": change.rows, "rejected_marks": change.rejects, "ignored_marks": change.ignored}

    into = into or continued(spark, location, "attendance-marks")
    return store_once(spark, into, "attendance_marks", "attendance", "seq", marks, work)


def add_members(spark: SparkSession, location: str, into: str | None = None, posts: DataFrame | None = None) -> DataFrame:
    """Adds the people of member-form posts (by default the snapshot's); returns them with what they picked.

    Refused posts are stored as ``rejected_members``. A post that an earlier delivery stored is
    passed over with its picks.
    """
    posts = read_batch(spark, location, "member_changes").where("action = 'insert'") if posts is None else posts

    def work(t: Tables, new: DataFrame) -> dict[str, DataFrame]:
        added = changes.new_members(t, new)
        return {"members": added.members, "attendance": added.attendance, "rejected_members": added.rejects}

    into = into or continued(spark, location, "added-members")
    members = store_once(spark, into, "member_posts", "members", "seq", posts, work)
    attendance = update_rows(spark, history(spark, into), "attendance", "member_posts")
    return changes.with_picks(members, load_tables(spark, into).attendance.limit(0) if attendance is None else attendance)


def edit_members(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Overwrites members from the snapshot's edit posts; returns the edited members.

    Refused posts are stored as ``rejected_edits``. Each returned member has the ``seq`` of the post
    that decided and its picks.
    """
    picks = {c: F.array_compact(c) for c in ("event_ids", "session_ids")}
    posts = read_batch(spark, location, "member_changes").where("action = 'edit'").dropDuplicates(["seq"])
    posts = posts.withColumns(picks).withColumnRenamed("member_id", "id")
    output, _ = store_change(spark, location, output, "member_edits", lambda t: changes.edit_members(t, posts), rejected_edits="rejects")
    found = {name: update_rows(spark, history(spark, output), name, "member_edits") for name in ("members", "attendance", "rejected_edits")}
    t = load_tables(spark, output)
    if found["members"] is None:
        return changes.with_picks(t.members.limit(0).selectExpr("id", "null as seq", *MEMBER_FIELDS, "created_at"), t.attendance.limit(0))
    accepted = posts if found["rejected_edits"] is None else posts.join(found["rejected_edits"], "seq", "left_anti")
    deciding = accepted.groupBy("id").agg(F.max("seq").alias("seq"))
    edited = found["members"].join(deciding, "id").select("id", "seq", *MEMBER_FIELDS, "created_at")
    return changes.with_picks(edited, t.attendance.limit(0) if found["attendance"] is None else found["attendance"])


def add_admins(spark: SparkSession, location: str, posts: DataFrame, into: str | None = None) -> DataFrame:
    """Adds the accounts of account-form ``posts``; returns the accepted ones.

    Refused posts are stored as ``rejected_admins``. A post that was stored before is passed over.
    """
    def work(t: Tables, new: DataFrame) -> dict[str, DataFrame]:
        added, rejects = changes.new_admins(t, new)
        return {"admins": added, "rejected_admins": rejects}

    into = into or continued(spark, location, "added-admins")
    return store_once(spark, into, "account_posts", "admins", "seq", posts, work)


def apply_member_changes(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Applies the snapshot's member changes; returns the members table afterwards.

    Refused changes are stored as ``rejected_changes``.
    """
    batch = read_batch(spark, location, "member_changes")
    output, _ = store_change(
        spark, location, output, "member_changes", lambda t: changes.apply_member_changes(t, batch), rejected_changes="rejects")
    return load_tables(spark, output).members


def member_versions(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Writes every version of every member's details, from the snapshot's members and member changes, into
    the new folder ``output``; returns them. Refused changes are written beside them as ``rejected_changes``."""
    output = output or fresh_folder(spark, "member-versions")
    versions, rejects = changes.member_versions(load_tables(spark, location), read_batch(spark, location, "member_changes"))
    write_tables({"member_versions": versions, "rejected_changes": rejects}, output)
    return spark.read.parquet(table_path(output, "member_versions"))


def replace_member_attendance(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Rebuilds the attendance of members edited in the snapshot's member changes.

    Each existing member's highest-seq edit gives the picks. Returns, per replaced member,
    one row per distinct (member, event, session) of the new rows with its row count. Members whose
    picks are refused are stored as ``skipped_members``.
    """
    batch = read_batch(spark, location, "member_changes")
    output, change = store_change(
        spark, location, output, "replaced_attendance",
        lambda t: changes.replace_member_attendance(t, changes.latest_edit_picks(t, batch)), skipped_members="rejects")
    rows = update_rows(spark, history(spark, output), "attendance", "replaced_attendance")
    rows = change.rows.limit(0) if rows is None else rows
    return rows.groupBy("member_id", "event_id", "session_id").agg(
        F.first("status").alias("status"), F.count(F.lit(1)).alias("row_count")
    )


def merge_duplicate_members(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Merges members who registered more than once; returns the remaining ones with what they took in.

    The stored members keep the ids that they took in, in a column of their own.
    """
    _, change = store_change(spark, location, output, "merged_members", duplicates.merge_duplicate_members)
    return change.rows
