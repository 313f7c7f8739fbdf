"""A tiny snapshot of made-up rows for hand-worked cases; unlisted columns are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.schema import SCHEMAS, Tables


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tiny_tables(spark: SparkSession) -> Tables:
    members = [
        {"id": 1, "full_name_en": "Alex", "city": "Northport", "work": "", "field_of_study": "Biology"},
        {"id": 2, "full_name_en": "Blair", "city": None, "work": "Nurse"},
        {"id": 3, "full_name_en": "Émile", "city": "Southport"},
        {"id": 4, "full_name_en": "Alex", "city": "A\\B"},
    ]
    events = [
        {"id": 1, "name": "Coding", "event_date": "2024-03-01"},
        {"id": 2, "name": "Coding", "event_date": "2024-06-01"},
        {"id": 3, "name": "Debate", "event_date": None},
    ]
    sessions = [
        {"id": 1, "event_id": 1, "name": "Intro", "session_date": "2024-03-02"},
        {"id": 2, "event_id": 1, "name": "Lab", "session_date": ""},
        {"id": 3, "event_id": 2, "name": "Recap", "session_date": None},
    ]
    attendance = [
        {"id": 1, "member_id": 1, "event_id": 1, "session_id": None, "status": "Present"},
        {"id": 2, "member_id": 1, "event_id": 1, "session_id": None, "status": "Present"},
        {"id": 3, "member_id": 1, "event_id": 1, "session_id": 1, "status": "Present"},
        {"id": 4, "member_id": 2, "event_id": 1, "session_id": 1, "status": "Absent"},
        {"id": 5, "member_id": 2, "event_id": 2, "session_id": 1, "status": "Present"},
        {"id": 6, "member_id": 2, "event_id": 1, "session_id": 2, "status": "Present"},
        {"id": 7, "member_id": 3, "event_id": 2, "session_id": None, "status": "Present"},
    ]
    forms = [{"id": 1, "title": "Intake"}, {"id": 2, "title": "Intake"}, {"id": 3, "title": "Exit"}]
    responses = [{"id": 1, "survey_name": "Intake"}, {"id": 2, "survey_name": "Intake"}, {"id": 3, "survey_name": "Retired"}]
    texts = ["Ethnicity", "Full Name", "School name", "Why this workshop?", "Rating", "Comments"]
    questions = [
        {"id": i, "survey_form_id": 1, "question_text": text, "field_key": f"custom_{i}", "field_type": "text", "sort_order": i}
        for i, text in enumerate(texts, start=1)
    ]
    return Tables(
        members=frame(spark, "members", members),
        org_events=frame(spark, "org_events", events),
        event_sessions=frame(spark, "event_sessions", sessions),
        attendance=frame(spark, "attendance", attendance),
        surveys=frame(spark, "surveys", responses),
        survey_forms=frame(spark, "survey_forms", forms),
        survey_questions=frame(spark, "survey_questions", questions),
        admins=frame(spark, "admins", []),
    )
