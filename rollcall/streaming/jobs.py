"""Continuous versions of the batch jobs, with Structured Streaming.

Each stream reads arriving batch files and takes every micro-batch into a snapshot, by the code of the
batch job. The snapshot remembers the keys of what it stored, so a copy is passed over however late
it arrives, a micro-batch that runs again after a restart adds nothing, and no state grows beside the
snapshot. Offsets are kept in the snapshot's folder. A row's id is fixed when it is stored.

Which of two check-ins of the same session counts as the stored one depends on seq, not on arrival:
``added_marks`` says which. Member changes take effect in seq order too: when one arrives, the members
that it touches are worked out again from their own changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.joins import rows_of
from rollcall.functions.numbering import assign_ids, high_water
from rollcall.operators import changes
from rollcall.plans.changes import record_attendance_marks
from rollcall.plans.deliveries import store_once, stored_rows
from rollcall.plans.surveys import ingest_survey_submissions
from rollcall.schema import BATCH_SCHEMAS, STANDARD_FIELDS, Tables
from rollcall.session import cut_lineage
from rollcall.sources.streams import read_stream
from rollcall.sources.tables import load_tables, tables_at
from rollcall.sources.updates import NUMBER, continued, history, turn, update_rows, write_update


@dataclass(frozen=True)
class StreamRun:
    """The snapshot that a stream updates, which also keeps the stream's progress."""

    output: str


def _start(spark: SparkSession, location: str, name: str, stream: DataFrame, handle, run: StreamRun, once: bool):
    """Starts ``handle`` on every micro-batch. The snapshot begins as the one at ``location``, or is that one."""
    if run.output.rstrip("/") != location.rstrip("/"):
        continued(spark, location, name, run.output)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{run.output.rstrip('/')}/_progress/{name}")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def _stored(spark: SparkSession, run: StreamRun, source: str, name: str, schema: str) -> DataFrame:
    rows = stored_rows(spark, run.output, source, name)
    return spark.createDataFrame([], schema) if rows is None else rows


# Check-ins -------------------------------------------------------------------------------

_MARK = "seq bigint, id bigint, member_id bigint, event_id bigint, session_id bigint, status string"


def start_attendance_marks(spark: SparkSession, location: str, run: StreamRun, once: bool = True, files_per_trigger: int | None = None):
    """Starts recording check-ins from ``location``'s ``attendance_marks`` in attendance as they arrive."""
    def handle(batch: DataFrame, epoch: int) -> None:
        record_attendance_marks(spark, location, run.output, batch)

    return _start(spark, location, "attendance_marks", read_stream(spark, location, "attendance_marks", files_per_trigger), handle, run, once)


def added_marks(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The attendance rows that check-ins added so far, each with the lowest seq that asked for it."""
    stored = _stored(spark, run, "attendance_marks", "attendance", _MARK).select(*[c.split()[0] for c in _MARK.split(", ")])
    key = ["member_id", "event_id", "session_id"]
    again = _stored(spark, run, "attendance_marks", "ignored_marks", _MARK).groupBy(*key).agg(F.min("seq").alias("__seq"))
    return stored.join(again, key, "left").withColumn("seq", F.least("seq", "__seq")).select(*stored.columns)


def rejected_marks(spark: SparkSession, run: StreamRun) -> DataFrame:
    return _stored(spark, run, "attendance_marks", "rejected_marks", "seq bigint, reason string").select("seq", "reason")


def start_live_counts(spark: SparkSession, location: str, run: StreamRun, once: bool = True, files_per_trigger: int | None = None):
    """Starts keeping per-event check-in counts current as marks arrive.

    A mark counts when the check-in job would add it. Counted marks are deduplicated in the
    state store by their key (the seq of a whole-event mark, the (member, event, session) of
    a session mark), and a second deduplication by (event, member) flags the first counted
    mark of each attendee. Each micro-batch stores only its per-event increments; all state
    is keyed by member, so a popular event is spread over many keys.
    """
    t = load_tables(spark, location)
    marks = read_stream(spark, location, "attendance_marks", files_per_trigger).dropDuplicates(["seq"])
    valid = changes.check_marks(t, marks).filter(F.col("reason").isNull())
    recorded = (
        t.attendance.filter(F.col("session_id").isNotNull())
        .select("member_id", "event_id", "session_id").distinct()
        .withColumn("__recorded", F.lit(True))
    )
    key = F.when(F.col("session_id").isNull(), F.concat(F.lit("mark:"), F.col("seq").cast("string"))).otherwise(
        F.concat_ws("/", "member_id", "event_id", "session_id")
    )
    counted = (
        valid.join(recorded, ["member_id", "event_id", "session_id"], "left")
        .filter(F.col("__recorded").isNull())
        .withColumn("__key", key)
        .dropDuplicates(["__key"])
        .select("event_id", "member_id", "session_id")
    )
    firsts = counted.dropDuplicates(["event_id", "member_id"])
    tagged = counted.withColumn("__first", F.lit(False)).unionByName(firsts.withColumn("__first", F.lit(True)))

    def handle(batch: DataFrame, epoch: int) -> None:
        increments = batch.groupBy("event_id").agg(
            F.count(F.when(~F.col("__first"), 1)).alias("checkins"),
            F.count(F.when(F.col("__first"), 1)).alias("distinct_members"),
            F.count(F.when(~F.col("__first") & F.col("session_id").isNull(), 1)).alias("full_event_checkins"),
        ).withColumn("epoch", F.lit(epoch))
        store_once(spark, run.output, "live_counts", "event_increments", "epoch", increments, lambda _, new: {"event_increments": new})

    return _start(spark, location, "live_counts", tagged, handle, run, once)


def live_event_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Per event with counted check-ins so far: check-ins, distinct members and whole-event
    check-ins, summed from the per-batch increments."""
    counts = ["checkins", "distinct_members", "full_event_checkins"]
    increments = _stored(spark, run, "live_counts", "event_increments", "event_id bigint, " + ", ".join(f"{c} bigint" for c in counts))
    return increments.groupBy("event_id").agg(*[F.sum(c).cast("long").alias(c) for c in counts])


# Survey submissions ----------------------------------------------------------------------

RESPONSE_COLUMNS = ["id", "submission_id", "survey_name", "response_time", *STANDARD_FIELDS, "raw_answers"]


def start_survey_submissions(spark: SparkSession, location: str, run: StreamRun, once: bool = True, files_per_trigger: int | None = None):
    """Starts storing arriving submissions as survey responses. Answers, questions and forms are static."""
    def handle(batch: DataFrame, epoch: int) -> None:
        ingest_survey_submissions(spark, location, run.output, batch)

    return _start(spark, location, "form_submissions", read_stream(spark, location, "form_submissions", files_per_trigger), handle, run, once)


def stored_responses(spark: SparkSession, run: StreamRun) -> DataFrame:
    schema = ", ".join(f"{c} {'bigint' if c in ('id', 'submission_id') else 'string'}" for c in RESPONSE_COLUMNS)
    return _stored(spark, run, "form_submissions", "surveys", schema).select(*RESPONSE_COLUMNS)


def rejected_submissions(spark: SparkSession, run: StreamRun) -> DataFrame:
    schema = "submission_id bigint, form_id bigint, reason string"
    return _stored(spark, run, "form_submissions", "rejected_submissions", schema).select("submission_id", "form_id", "reason")


# Member changes --------------------------------------------------------------------------

_SOURCE = "member_stream"
_OWNERS = "insert_seq bigint, member_id bigint, id bigint"


def start_member_changes(spark: SparkSession, location: str, run: StreamRun, once: bool = True, files_per_trigger: int | None = None):
    """Starts applying arriving member changes, keeping members and attendance current.

    Changes name inserted members by the ids that the batch job would give them: by rank among all
    inserts. A late insert moves the ranks after it. What stays is the id under which a member is
    stored. Both are kept for each inserted member, as ``member_owners``.

    For each micro-batch, the members that it names or inserts, and those whose rank moved, are worked
    out again from the tables at ``location`` and all their changes so far. Only their rows are
    written. So the work follows what arrives; of older changes only keys are looked through.
    """
    base = load_tables(spark, location)
    high = high_water(base.members)

    def handle(batch: DataFrame, epoch: int) -> None:
        with turn:
            _apply_arrived(spark, run, base, high, batch)

    return _start(spark, location, "member_changes", read_stream(spark, location, "member_changes", files_per_trigger), handle, run, once)


def _apply_arrived(spark: SparkSession, run: StreamRun, base: Tables, high: int, batch: DataFrame) -> None:
    past = history(spark, run.output)
    columns = [*BATCH_SCHEMAS["member_changes"].fieldNames(), "inserts"]
    log, owners = (update_rows(spark, past, name, _SOURCE) for name in ("member_change_log", "member_owners"))
    owners = spark.createDataFrame([], f"{_OWNERS}, {NUMBER} int") if owners is None else owners

    new = batch.dropDuplicates(["seq"])
    new = new if log is None else new.join(log.select("seq"), "seq", "left_anti")
    new = new.join(changes.bad_pick_seqs(new.where("action = 'insert'"), base.org_events), "seq", "left")
    new = cut_lineage(new.withColumn("inserts", (F.col("action") == "insert") & F.col("__bad_pick").isNull()).select(*columns))
    log = new if log is None else log.select(*columns).unionByName(new)

    # Inserts from the first new one on: their rank, and the id that they have or now get.
    first = new.where("inserts").agg(F.min("seq")).first()[0]
    moved = spark.createDataFrame([], _OWNERS)
    if first is not None:
        later = log.where(F.col("inserts") & (F.col("seq") >= first)).select(F.col("seq").alias("insert_seq"))
        before = log.where(F.col("inserts") & (F.col("seq") < first)).count()
        ranked = cut_lineage(assign_ids(later, high + before, [F.col("insert_seq").asc()], name="member_id"))
        ranked = ranked.join(owners.select("insert_seq", "id").distinct(), "insert_seq", "left")
        given = assign_ids(ranked.where("id is null").drop("id"), max(high, high_water(owners)), [F.col("insert_seq").asc()])
        moved = cut_lineage(ranked.where("id is not null").unionByName(given))

    named = new.where(F.col("action").isin("edit", "delete") & F.col("member_id").isNotNull()).select("member_id")
    touched = cut_lineage(named.union(moved.select("member_id")).distinct())
    # Of the members that ever had a rank, the one stored last has it now.
    holders = rows_of(owners, touched, "member_id").join(moved, "member_id", "left_anti").groupBy("member_id")
    holders = holders.agg(F.max(F.struct(NUMBER, "insert_seq", "id")).alias("last")).select("last.insert_seq", "member_id", "last.id")
    holders = cut_lineage(holders.unionByName(moved.select("insert_seq", "member_id", "id")))

    theirs = rows_of(log.where(F.col("action").isin("edit", "delete")), touched, "member_id")
    inserts = log.where("inserts").drop("member_id").join(holders.select(F.col("insert_seq").alias("seq"), "member_id"), "seq")
    others = new.where(~F.col("inserts") & (F.col("member_id").isNull() | ~F.col("action").isin("edit", "delete")))
    told = cut_lineage(theirs.unionByName(inserts).unionByName(others))
    part = base.with_tables(
        members=rows_of(base.members, touched.withColumnRenamed("member_id", "id"), "id"),
        attendance=rows_of(base.attendance, touched, "member_id"))
    now = tables_at(spark, past)
    change = changes.apply_member_changes(part, told.drop("inserts"), numbered=True, attendance_after=high_water(now.attendance))

    ids = holders.select("member_id", F.col("id").alias("given"))
    def stored_as(rows: DataFrame, column: str) -> DataFrame:
        found = rows.join(ids.withColumnRenamed("member_id", column), column, "left")
        return found.withColumn(column, F.coalesce("given", column)).select(*rows.columns)

    gone = cut_lineage(stored_as(touched, "member_id"))
    write_update(
        spark, run.output, past, _SOURCE,
        {"members": stored_as(change.tables.members, "id"), "attendance": stored_as(change.tables.attendance, "member_id"),
         "member_owners": moved, "member_change_log": new,
         "change_outcomes": told.select("seq").join(change.rejects, "seq", "left")},
        {"members": gone.withColumnRenamed("member_id", "id"), "attendance": rows_of(now.attendance, gone, "member_id")})


def current_members(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Members after every change applied so far, with the seq of the insert that created
    each new member (NULL for members that existed before)."""
    inserted = _stored(spark, run, _SOURCE, "member_owners", _OWNERS).select("id", "insert_seq").distinct()
    return load_tables(spark, run.output).members.join(inserted, "id", "left")


def rejected_changes(spark: SparkSession, run: StreamRun) -> DataFrame:
    """(seq, reason) of the changes that are refused as things stand; a late change can alter that."""
    told = _stored(spark, run, _SOURCE, "change_outcomes", f"seq bigint, reason string, {NUMBER} int")
    last = told.groupBy("seq").agg(F.max(F.struct(NUMBER, "reason")).alias("last"))
    return last.select("seq", "last.reason").where("reason is not null")
