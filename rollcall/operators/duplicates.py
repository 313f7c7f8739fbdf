"""People who registered more than once, merged into one member each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.joins import is_small, join_counted
from rollcall.functions.text import first_filled, strip_text
from rollcall.operators.changes import Change
from rollcall.schema import MEMBER_FIELDS, Tables
from rollcall.session import cut_lineage, saved


def merge_duplicate_members(t: Tables) -> Change:
    """Merges members with the same email, in any case and without surrounding white space.

    The lowest id stays and takes, for each text field that is missing, the first value of the others
    by id. Their attendance moves to it. Of attendance rows with the same member, event and session
    the lowest id stays; rows without a session all do. NULL and blank emails match nobody.

    The change's ``rows`` are all remaining members with merged_ids, the ids that each took in, and
    attendance_count. However many share an email, only ids and first values are gathered for it.
    """
    emails = t.members.select("id", strip_text(F.lower("email")).alias("email")).where("email != ''")
    people = cut_lineage(emails.groupBy("email").agg(F.min("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    merged = cut_lineage(join_counted(emails, people, "email", "n").select("id", "kept"))

    values = [F.min(F.when(F.col(c) != "", F.struct("id", F.col(c).alias("value")))).alias(c) for c in MEMBER_FIELDS]
    theirs = t.members.select("id", *MEMBER_FIELDS).join(merged, "id").groupBy("kept").agg(
        *values, F.array_sort(F.collect_list(F.when(F.col("id") != F.col("kept"), F.col("id")))).alias("merged_ids"))
    theirs = cut_lineage(theirs.select(F.col("kept").alias("id"), *[F.col(c)["value"].alias(f"__{c}") for c in MEMBER_FIELDS], "merged_ids"))
    filled = saved(t.members.join(theirs, "id").select(
        "id", *[F.coalesce(first_filled(c, f"__{c}", default=None), F.col(c)).alias(c) for c in MEMBER_FIELDS], "created_at", "merged_ids"),
        "merged-members")

    # Most members may be merged, so attendance is gone through once, and what changes in it is kept.
    gone = merged.where("id != kept").select(F.col("id").alias("member_id"), "kept")
    rows = t.attendance.join(F.broadcast(gone) if is_small(gone) else gone, "member_id", "left").withColumnsRenamed({"member_id": "previous_id"})
    rows = rows.withColumn("member_id", F.coalesce("kept", "previous_id"))
    # A key's rows are few unless the same person was merged from many, so these rows are spread by key.
    place = F.rank().over(Window.partitionBy("member_id", "event_id", "session_id").orderBy("id"))
    rows = rows.withColumn("again", (place > 1) & F.expr("member_id is not null and event_id is not null and session_id is not null"))
    touched = saved(rows.where("again or kept is not null").drop("kept"), "merged-attendance")
    moved = touched.where("not again")

    added = {"members": filled, "attendance": moved.select(t.attendance.columns)}
    removed = {"members": merged, "attendance": touched.select("id")}
    tables = t.edited(added, removed)
    counts = [df.select(F.col(member).alias("id"), F.lit(n).alias("n"))
              for df, member, n in ((t.attendance, "member_id", 1), (touched, "previous_id", -1), (moved, "member_id", 1))]
    counts = counts[0].union(counts[1]).union(counts[2]).groupBy("id").agg(F.sum("n").alias("attendance_count"))
    remaining = tables.members.join(theirs.select("id", "merged_ids"), "id", "left").join(counts, "id", "left").select(
        *tables.members.columns, F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
        F.coalesce("attendance_count", F.lit(0)).cast("long").alias("attendance_count"))
    return Change(tables, remaining, merged.limit(0), added=added, removed=removed)
