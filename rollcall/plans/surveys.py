"""Survey jobs over one snapshot folder: question keys, collisions, orphans and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import surveys
from rollcall.plans.deliveries import store_once
from rollcall.schema import Tables
from rollcall.sources.tables import load_tables, read_batch
from rollcall.sources.updates import continued


def classify_questions(spark: SparkSession, location: str) -> DataFrame:
    """Every question with its ``answer_key``."""
    return surveys.classify_questions(load_tables(spark, location).survey_questions)


def question_key_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Forms where two or more questions feed the same standard field."""
    return surveys.question_key_collisions(load_tables(spark, location).survey_questions)


def orphaned_survey_responses(spark: SparkSession, location: str) -> DataFrame:
    """Responses whose survey name equals no form title, grouped by that name (NULL too)."""
    return surveys.orphaned_survey_responses(load_tables(spark, location))


def ingest_survey_submissions(
    spark: SparkSession, location: str, into: str | None = None, submissions: DataFrame | None = None
) -> DataFrame:
    """Stores posted submissions (by default the snapshot's) as survey responses; returns the responses.

    They are added to the snapshot ``into``: ``location`` itself, or by default a new one that continues
    it. Refused submissions are stored as ``rejected_submissions``. A submission that an earlier
    delivery stored is passed over.
    """
    posted = read_batch(spark, location, "form_submissions") if submissions is None else submissions
    answers = read_batch(spark, location, "form_answers")

    def work(t: Tables, new: DataFrame) -> dict[str, DataFrame]:
        result = surveys.ingest_survey_submissions(t, new, answers)
        return {"surveys": result.responses, "rejected_submissions": result.rejects}

    into = into or continued(spark, location, "survey-submissions")
    return store_once(spark, into, "form_submissions", "surveys", "submission_id", posted, work)


def survey_results(spark: SparkSession, location: str) -> DataFrame:
    """How many submissions gave each answer to each question, and their share."""
    t = load_tables(spark, location)
    return surveys.survey_results(
        t, read_batch(spark, location, "form_submissions"), read_batch(spark, location, "form_answers"))
