"""Join-and-aggregate reports over attendance: rankings, per-event and per-session listings.

No report filters on attendance status: every row counts. Facts are aggregated before they
are joined to a dimension, and reports that start from a dimension keep idle rows with a
count of 0. Orderings always end with a unique id, and positions come from
``with_position`` so that no table or hot key is numbered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.joins import join_parent, rows_of
from rollcall.functions.numbering import with_position
from rollcall.functions.text import (
    DIRECTORY_COLUMNS,
    FULL_EVENT,
    PERSON_COLUMNS,
    first_filled,
    keyword_filter,
    matches_any,
    search_text,
    session_label,
    strip_text,
    work_or_field,
)
from rollcall.schema import Tables


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


#: Sessions that an event may have for the scan of attendance to be told their ids.
_FEW = 1000


def _equal(df: DataFrame, column: str, value: int | None) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == value)


def of_event(t: Tables, event_id: int | None) -> Tables:
    """The tables with only the rows that belong to one event; all rows if it is None.

    As in the other functions like this one, the condition reaches the files. Those that
    ``save_snapshot`` wrote are sorted so that most are skipped.
    """
    return t if event_id is None else t.with_tables(
        org_events=_equal(t.org_events, "id", event_id), attendance=_equal(t.attendance, "event_id", event_id))


def of_session(t: Tables, session_id: int | None) -> Tables:
    """The tables with only one session and the attendance rows that name it."""
    return t if session_id is None else t.with_tables(
        event_sessions=_equal(t.event_sessions, "id", session_id), attendance=_equal(t.attendance, "session_id", session_id))


def of_member(t: Tables, member_id: int | None) -> Tables:
    """The tables with only one member and their attendance."""
    return t if member_id is None else t.with_tables(
        members=_equal(t.members, "id", member_id), attendance=_equal(t.attendance, "member_id", member_id))


def of_event_sessions(t: Tables, event_id: int | None) -> Tables:
    """The tables with only one event's sessions and the attendance rows that name one of them, under any event."""
    if event_id is None:
        return t
    sessions = _equal(t.event_sessions, "event_id", event_id)
    ids = [row.id for row in sessions.select("id").limit(_FEW + 1).collect()]
    named = t.attendance.filter(F.col("session_id").isin(ids)) if len(ids) <= _FEW else rows_of(
        t.attendance, sessions.select(F.col("id").alias("session_id")), "session_id")
    return t.with_tables(event_sessions=sessions, attendance=named)


def repeated_text(value: str, count: str, sep: str) -> Column:
    """The value as text that repeats it ``count`` times."""
    return F.when(F.col(count) == 1, F.col(value)).otherwise(F.array_join(F.array_repeat(F.col(value), F.col(count).cast("int")), sep))


def member_event_rows(attendance: DataFrame) -> DataFrame:
    """Attendance rows per (member, event) pair, counted map-side before any shuffle."""
    return attendance.groupBy("member_id", "event_id").agg(F.count(F.lit(1)).alias("__rows"))


def member_activity(attendance: DataFrame) -> DataFrame:
    """Per member id: attendance rows and distinct event ids, exact, from the pair counts."""
    return member_event_rows(attendance).groupBy("member_id").agg(
        F.sum("__rows").cast("long").alias("attendance_count"),
        F.count("event_id").alias("event_count"),
    )


def rows_per(attendance: DataFrame, column: str) -> DataFrame:
    """How many attendance rows name each value of ``column``: the most that a listing can have of it."""
    return attendance.groupBy(column).count()


def event_activity(attendance: DataFrame) -> DataFrame:
    """Per event id: distinct members and attendance rows, exact, from the pair counts."""
    return member_event_rows(attendance).groupBy("event_id").agg(
        F.count("member_id").alias("unique_attendees"),
        F.sum("__rows").cast("long").alias("total_records"),
    )


def dashboard_counts(t: Tables) -> DataFrame:
    """One row holding the sizes of members, events, sessions, attendance and responses."""
    sizes = [
        ("members", t.members), ("events", t.org_events), ("sessions", t.event_sessions),
        ("attendance", t.attendance), ("surveys", t.surveys),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("part"), "n") for name, df in sizes]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    names = [name for name, _ in sizes]
    wide = stacked.groupBy().pivot("part", names).agg(F.sum("n"))
    return wide.select([F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def top_members(t: Tables, k: int = 12) -> DataFrame:
    """The ``k`` members with the most attendance rows, then by name and id.

    The distinct event count is reported but is not a sort key. Top-k is a bounded sort
    (``TakeOrderedAndProject``), so the final numbering runs over ``k`` rows only.
    """
    act = member_activity(t.attendance).withColumnRenamed("attendance_count", "total_attendances")
    act = act.withColumnRenamed("event_count", "total_events")
    ranked = (
        t.members.select("id", "full_name_en", "phone")
        .join(act, F.col("id") == act["member_id"], "left")
        .select("id", "full_name_en", "phone", _zero("total_attendances"), _zero("total_events"))
    )
    order = [_desc("total_attendances"), _asc("full_name_en"), _asc("id")]
    top = ranked.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def event_overview(t: Tables) -> DataFrame:
    """Every event with exact distinct attendees and record counts, by name."""
    act = event_activity(t.attendance)
    out = t.org_events.select("id", "name").join(act, F.col("id") == act["event_id"], "left").select(
        "id", "name", _zero("unique_attendees"), _zero("total_records")
    )
    return with_position(out, [_asc("name"), _asc("id")])


def event_directory(t: Tables) -> DataFrame:
    """All event columns with distinct attendees and attendance records, by name."""
    act = event_activity(t.attendance).withColumnRenamed("total_records", "attendance_records")
    out = t.org_events.join(act, F.col("id") == act["event_id"], "left").select(
        "id", "code", "name", "event_date", "location", "event_type", "notes",
        _zero("unique_attendees"), _zero("attendance_records"),
    )
    return with_position(out, [_asc("name"), _asc("id")])


def _searched_attendance(t: Tables, q: str | None, columns: list[str]) -> DataFrame:
    """The attendance of members that the search keeps; all of it without a search."""
    if not search_text(q):
        return t.attendance
    kept = keyword_filter(t.members, q, columns).select(F.col("id").alias("member_id"))
    return t.attendance.join(kept, "member_id", "left_semi")


def active_members(t: Tables, q: str | None = None) -> DataFrame:
    """Searched members ranked by attendance rows, distinct events, name and id.

    ``events_attended`` lists the distinct names of the existing events a member attended,
    sorted and joined by ','; NULL when there are none. The rank counts kept members only.
    """
    kept = keyword_filter(t.members, q, PERSON_COLUMNS).select(
        "id", "full_name_en", "full_name_ar", "phone", "city", "studied_where", "work"
    )
    events = t.org_events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"))
    # One row per member and event gives the counts and the names in one pass over attendance.
    pairs = member_event_rows(_searched_attendance(t, q, PERSON_COLUMNS)).join(events, "event_id", "left")
    act = pairs.groupBy("member_id").agg(
        F.sum("__rows").cast("long").alias("attendance_count"),
        F.count("event_id").alias("event_count"),
        F.array_sort(F.collect_set("event_name")).alias("__names"),
    )
    out = kept.join(act, kept["id"] == act["member_id"], "left").select(
        "id", "full_name_en", "full_name_ar", "phone", "city", "studied_where", "work",
        _zero("attendance_count"), _zero("event_count"),
        F.when(F.size("__names") > 0, F.array_join("__names", ",")).alias("events_attended"),
    )
    order = [_desc("attendance_count"), _desc("event_count"), _asc("full_name_en"), _asc("id")]
    return with_position(out, order, name="activity_rank")


def member_directory(t: Tables, q: str | None = None) -> DataFrame:
    """Searched members with attendance and distinct event counts, by name."""
    kept = keyword_filter(t.members, q, DIRECTORY_COLUMNS)
    act = member_activity(_searched_attendance(t, q, DIRECTORY_COLUMNS))
    out = kept.join(act, kept["id"] == act["member_id"], "left").select(
        "id", "full_name_en", "phone", "city", _zero("attendance_count"), _zero("event_count"),
        work_or_field().alias("work_or_field"),
    )
    return with_position(out, [_asc("full_name_en"), _asc("id")])


def _existing_events(t: Tables) -> DataFrame:
    return t.org_events.select(F.col("id").alias("event_id"))


def _session_names(t: Tables) -> DataFrame:
    return t.event_sessions.select(
        F.col("id").alias("session_id"),
        F.col("name").alias("session_name"),
        F.col("session_date"),
    )


def event_attendees(t: Tables, q: str | None = None, event_id: int | None = None) -> DataFrame:
    """Per existing event, each kept member with rows under that event id.

    ``session_names`` holds one name per row ('Full event' for a NULL or unknown session),
    sorted with repeats and joined by ', '. Positions are by name within the event and
    ``attendee_total`` counts the event's rows of this result.

    ``event_id`` gives only that event's part.
    """
    t = of_event(t, event_id)
    sessions = _session_names(t).select("session_id", "session_name")
    rows = (
        _searched_attendance(t, q, PERSON_COLUMNS).select("id", "event_id", "member_id", "session_id")
        .transform(join_parent, _existing_events(t), "event_id", "id", "left_semi")
        .transform(join_parent, sessions, "session_id", "id", "left")
        .select("event_id", "member_id", F.coalesce("session_name", F.lit(FULL_EVENT)).alias("value"))
    )
    # Counting each name first keeps a group's state as small as its distinct names, however many rows repeat them.
    per_name = rows.groupBy("event_id", "member_id", "value").agg(F.count(F.lit(1)).alias("n"))
    per_member = per_name.groupBy("event_id", "member_id").agg(
        F.sum("n").cast("long").alias("attendance_count"),
        F.collect_list(F.struct("value", repeated_text("value", "n", ", ").alias("text"))).alias("__names"),
    )
    kept = keyword_filter(t.members, q, PERSON_COLUMNS).select(
        F.col("id").alias("member_id"), "full_name_en", "work", "field_of_study"
    )
    out = per_member.join(kept, "member_id").select(
        "event_id", "member_id", "full_name_en", "attendance_count",
        F.array_join(F.sort_array("__names")["text"], ", ").alias("session_names"),
        work_or_field().alias("work_or_field"),
    )
    return with_position(
        out, [_asc("full_name_en"), _asc("member_id")], partition_by=["event_id"],
        total="attendee_total", sizes=rows_per(t.attendance, "event_id"),
    )


def _session_order(t: Tables, counts: DataFrame | None, count_col: str | None) -> DataFrame:
    sessions = t.event_sessions.select("event_id", "id", "name", "session_date")
    if counts is not None:
        sessions = sessions.join(counts, sessions["id"] == counts["__sid"], "left").select(
            "event_id", "id", "name", "session_date", _zero(count_col)
        )
    return with_position(
        sessions, [_asc("session_date"), _asc("name"), _asc("id")], partition_by=["event_id"]
    )


def session_unique_attendees(t: Tables, event_id: int | None = None) -> DataFrame:
    """Every session with the distinct members of rows naming it, whatever their event.

    ``event_id`` gives only the sessions of that event.
    """
    t = of_event_sessions(t, event_id)
    counts = (
        t.attendance.filter(F.col("session_id").isNotNull())
        .groupBy(F.col("session_id").alias("__sid"))
        .agg(F.count_distinct("member_id").alias("attendee_count"))
    )
    return _session_order(t, counts, "attendee_count")


def session_attendance_counts(t: Tables, event_id: int | None = None) -> DataFrame:
    """Every session with all attendance rows naming it, repeats and other events included.

    ``event_id`` gives only the sessions of that event.
    """
    t = of_event_sessions(t, event_id)
    counts = (
        t.attendance.filter(F.col("session_id").isNotNull())
        .groupBy(F.col("session_id").alias("__sid"))
        .agg(F.count(F.lit(1)).alias("attendance_count"))
    )
    return _session_order(t, counts, "attendance_count")


def session_attendee_rows(t: Tables, q: str | None = None) -> DataFrame:
    """Attendance rows naming an existing session, with their existing, kept member."""
    kept = keyword_filter(t.members, q, PERSON_COLUMNS).select(
        F.col("id").alias("member_id"), "full_name_en", "phone", "work", "field_of_study"
    )
    return (
        t.attendance.filter(F.col("session_id").isNotNull())
        .select("session_id", F.col("id").alias("attendance_id"), "member_id")
        .join(t.event_sessions.select(F.col("id").alias("session_id")), "session_id", "left_semi")
        .join(kept, "member_id")
    )


def session_attendees(t: Tables, q: str | None = None, session_id: int | None = None) -> DataFrame:
    """Per session, each attendance row's member, repeats kept, by name.

    ``session_id`` gives only that session's part.
    """
    t = of_session(t, session_id)
    rows = session_attendee_rows(t, q).select(
        "session_id", "attendance_id", "member_id", "full_name_en", "phone",
        work_or_field().alias("work_or_field"),
    )
    return with_position(
        rows, [_asc("full_name_en"), _asc("member_id"), _asc("attendance_id")],
        partition_by=["session_id"], sizes=rows_per(t.attendance, "session_id"),
    )


def session_header(t: Tables, q: str | None = None, session_id: int | None = None) -> DataFrame:
    """Each session of an existing event with that event and its searched attendee rows.

    ``session_id`` gives only that session.
    """
    t = of_session(t, session_id)
    counts = (
        session_attendee_rows(t, q)
        .groupBy(F.col("session_id").alias("__sid"))
        .agg(F.count(F.lit(1)).alias("attendee_rows"))
    )
    events = t.org_events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"))
    sessions = t.event_sessions.select(
        F.col("id").alias("session_id"), F.col("name").alias("session_name"), "session_date", "event_id"
    )
    return (
        sessions.join(events, "event_id")
        .join(counts, F.col("session_id") == counts["__sid"], "left")
        .select("session_id", "session_name", "session_date", "event_id", "event_name", _zero("attendee_rows"))
    )


def attendance_details(t: Tables) -> DataFrame:
    """Every row with existing member and event, with their names and the session's.

    Columns that a listing leaves out are not read.
    """
    members = t.members.select(F.col("id").alias("member_id"), "full_name_en", "full_name_ar", "phone")
    events = t.org_events.select(
        F.col("id").alias("event_id"), F.col("name").alias("event_name"), "event_date"
    )
    return (
        t.attendance.select(F.col("id").alias("attendance_id"), "member_id", "event_id", "session_id", "status")
        .join(members, "member_id")
        .transform(join_parent, events, "event_id", "attendance_id")
        .transform(join_parent, _session_names(t), "session_id", "attendance_id", "left")
    )


def member_history(t: Tables, member_id: int | None = None) -> DataFrame:
    """Per existing member, their rows under existing events with session details.

    ``member_id`` gives only that member's part.
    """
    t = of_member(t, member_id)
    rows = attendance_details(t).select(
        "member_id", "attendance_id", "event_name", "event_date", "session_name",
        "session_date", "status",
        session_label("session_name").alias("session_label"),
        first_filled("session_date", "event_date").alias("effective_date"),
    )
    return with_position(
        rows, [_asc("event_name"), _asc("session_date"), _asc("attendance_id")],
        partition_by=["member_id"], total="record_count", sizes=rows_per(t.attendance, "member_id"),
    ).select(
        "member_id", "attendance_id", "event_name", "event_date", "session_name", "session_date",
        "status", "session_label", "effective_date", "record_count", "position",
    )


def session_catalog(t: Tables, order: str = "event") -> DataFrame:
    """Sessions of existing events with the event's name, by event then date, or by date."""
    if order not in ("event", "date"):
        raise ValueError("order is 'event' or 'date'")
    events = t.org_events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"))
    rows = t.event_sessions.join(events, "event_id").select(
        "id", "event_id", "name", "session_date", "notes", "event_name"
    )
    keys = [_asc("event_name"), _asc("session_date")] if order == "event" else [_asc("session_date")]
    return with_position(rows, keys + [_asc("id")])


def attendance_log(t: Tables, q: str | None = None) -> DataFrame:
    """Every row with existing member and event, searchable by member, event or session name."""
    rows = attendance_details(t)
    cond = matches_any(q, ["full_name_en", "event_name", "session_name"])
    if cond is not None:
        rows = rows.filter(cond)
    rows = rows.select(
        "attendance_id", "full_name_en", "phone", "event_name", "event_date", "session_name",
        "session_date", session_label("session_name").alias("session_label"),
        first_filled("session_date", "event_date").alias("effective_date"),
    )
    return with_position(
        rows, [_asc("event_name"), _asc("session_date"), _asc("full_name_en"), _asc("attendance_id")]
    )


def event_roster(t: Tables, q: str | None = None, event_id: int | None = None) -> DataFrame:
    """Per existing event, its rows with member and session details, by session date.

    ``event_id`` gives only that event's part.
    """
    t = of_event(t, event_id)
    rows = attendance_details(t)
    cond = matches_any(q, ["full_name_en", "full_name_ar", "phone", "session_name"])
    if cond is not None:
        rows = rows.filter(cond)
    rows = rows.select(
        "event_id", "attendance_id", "member_id", "full_name_en", "full_name_ar", "phone",
        "session_name", session_label("session_name").alias("session_label"), "session_date",
    )
    order = [
        F.coalesce(F.col("session_date"), F.lit("")).asc(), _asc("session_name"),
        _asc("full_name_en"), _asc("attendance_id"),
    ]
    return with_position(rows, order, partition_by=["event_id"], sizes=rows_per(t.attendance, "event_id"))


def survey_form_counts(t: Tables) -> DataFrame:
    """Forms newest first with the responses whose survey name equals the title exactly."""
    counts = t.surveys.groupBy(F.col("survey_name").alias("__title")).agg(
        F.count(F.lit(1)).alias("response_count")
    )
    forms = t.survey_forms.select("id", "title", "created_at")
    out = forms.join(counts, forms["title"] == counts["__title"], "left").select(
        "id", "title", "created_at", _zero("response_count")
    )
    return with_position(out, [F.col("created_at").desc_nulls_last(), _asc("id")])


def audience_profile(t: Tables) -> DataFrame:
    """Per existing event, how many of its distinct existing members have each value of four fields.

    Values are compared in lower case without surrounding white space; missing ones are ''. All
    four fields are counted in one pass: each pair of event and member gives four rows.
    """
    fields = ["gender", "city", "current_status", "english_level"]
    values = [F.struct(F.lit(c).alias("field"), F.coalesce(strip_text(F.lower(c)), F.lit("")).alias("value")) for c in fields]
    members = t.members.select(F.col("id").alias("member_id"), F.array(*values).alias("values"))
    pairs = t.attendance.select("event_id", "member_id").distinct().join(members, "member_id")
    pairs = pairs.transform(join_parent, _existing_events(t), "event_id", "member_id", "left_semi")
    counts = pairs.select("event_id", F.inline("values")).groupBy("event_id", "field", "value").agg(F.count(F.lit(1)).alias("member_count"))
    whole = F.sum("member_count").over(Window.partitionBy("event_id", "field"))
    return counts.withColumn("member_share", F.col("member_count") / whole)


def monthly_activity(t: Tables, marks: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per month: new members, survey submissions, check-ins, and who came first or again.

    A check-in counts if its member exists, whatever its event. Copies of a check-in or a
    submission count once. Months without anything are left out.
    """
    def month(column: str) -> Column:
        return F.date_format(column, "yyyy-MM").alias("month")

    members = t.members.select(F.col("id").alias("member_id"))
    valid = marks.select("seq", month("marked_at"), F.col("member_id").alias("text")).distinct().where(F.col("text").rlike(r"^[0-9]+\z"))
    valid = valid.withColumn("member_id", F.col("text").try_cast("long")).join(members, "member_id", "left_semi")
    # One row for each member and month, however often the member came.
    visits = valid.groupBy("member_id", "month").agg(F.count(F.lit(1)).alias("check_ins"))
    first = visits.groupBy("member_id").agg(F.min("month").alias("first_month"))
    new = F.col("month") == F.col("first_month")
    zero = F.lit(0).cast("long")
    parts = [
        t.members.select(month("created_at"), F.lit(1).alias("new_members")),
        submissions.select("submission_id", month("submitted_at")).distinct().select("month", F.lit(1).alias("survey_submissions")),
        visits.join(first, "member_id").select(
            "month", "check_ins", F.lit(1).alias("active_members"), new.cast("int").alias("first_time_members"),
            (~new).cast("int").alias("returning_members")),
    ]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = ["new_members", "survey_submissions", "check_ins", "active_members", "first_time_members", "returning_members"]
    return together.where("month is not null").groupBy("month").agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in counts])
