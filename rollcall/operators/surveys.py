"""Survey forms and responses: numbering questions, mapping them to standard fields, and
turning posted submissions with long-format answers into stored responses.

A response holds the 13 standard fields plus a flattened text of every answer. Which field a
question feeds is decided by ordered substring rules on its lower-cased text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbering import assign_ids, high_water
from rollcall.functions.text import strip_text
from rollcall.schema import STANDARD_FIELDS, Tables, conform

# Ordered rules: the first field whose words occur in the lower-cased question text wins;
# a question matching none keeps its own field_key.
ANSWER_RULES: list[tuple[str, list[str]]] = [
    ("full_name", ["name"]),
    ("phone", ["phone", "mobile"]),
    ("birth_date", ["birth"]),
    ("gender", ["gender"]),
    ("city", ["city", "area"]),
    ("current_status", ["status"]),
    ("university_school", ["university", "school"]),
    ("field_work", ["field", "work"]),
    ("english_level", ["english"]),
    ("interest_reason", ["interest", "why"]),
    ("attended_before", ["attended", "before"]),
    ("learn_most", ["learn"]),
    ("heard_from", ["hear", "heard"]),
]

RAW_SEPARATOR = " | "


def answer_key(text: Column, field_key: Column) -> Column:
    """The standard field a question's answer goes to, or its own ``field_key``."""
    lowered = F.lower(text)
    expr = None
    for key, words in ANSWER_RULES:
        cond = reduce(lambda a, b: a | b, [lowered.contains(w) for w in words])
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.otherwise(field_key)


def classify_questions(questions: DataFrame) -> DataFrame:
    """Every question with its ``answer_key``."""
    return questions.select(
        "id", "survey_form_id", "question_text", "sort_order",
        answer_key(F.col("question_text"), F.col("field_key")).alias("answer_key"),
    )


def _question_order(sort_order: str = "sort_order", qid: str = "id") -> Column:
    """Sort key for questions: sort_order with NULL first, then id."""
    return F.struct(F.col(sort_order).isNotNull().alias("o0"), F.col(sort_order).alias("o1"), F.col(qid).alias("o2"))


def build_questions(forms: DataFrame) -> DataFrame:
    """Question rows from each form's parallel ``question_texts`` and ``field_types`` lists.

    Position ``i`` (1-based) is fixed before blank texts are dropped, so the kept rows keep
    gaps: the key is ``custom_<i>`` and the sort order ``i``. Texts are stripped of Unicode
    white space. The type is element ``i`` of the type list, or 'text' when the list is
    shorter.
    """
    exploded = forms.select(
        "survey_form_id", "field_types",
        F.posexplode("question_texts").alias("__pos", "__text"),
    )
    i = (F.col("__pos") + 1).cast("int")
    typed = F.when(F.size("field_types") >= i, F.element_at("field_types", i)).otherwise(F.lit("text"))
    return (
        exploded.select(
            "survey_form_id",
            strip_text("__text").alias("question_text"),
            F.concat(F.lit("custom_"), i.cast("string")).alias("field_key"),
            typed.alias("field_type"),
            i.alias("sort_order"),
        )
        .filter(F.col("question_text") != "")
    )


def question_key_collisions(questions: DataFrame) -> DataFrame:
    """Forms where two or more questions feed the same standard field.

    The question kept is the lowest by (sort_order, NULL first, id); the others' answers are
    lost. A form holds few questions, so each group's list is small.
    """
    keyed = classify_questions(questions).filter(F.col("answer_key").isin(STANDARD_FIELDS))
    grouped = keyed.groupBy("survey_form_id", "answer_key").agg(
        F.count(F.lit(1)).alias("question_count"),
        F.array_sort(F.collect_list(_question_order())).alias("__items"),
    )
    return grouped.filter(F.col("question_count") >= 2).select(
        "survey_form_id", "answer_key", "question_count",
        F.col("__items")[0]["o2"].alias("kept_question_id"),
        F.array_sort(F.transform(F.slice("__items", 2, 1 << 30), lambda x: x["o2"])).alias("lost_question_ids"),
    )


def orphaned_survey_responses(t: Tables) -> DataFrame:
    """Responses whose survey name equals no form title, grouped by that name (NULL too).

    Responses are counted per name first, so only one row per distinct name meets the
    titles.
    """
    per_name = t.surveys.groupBy("survey_name").agg(
        F.count(F.lit(1)).alias("response_count"),
        F.max("response_time").alias("latest_response_time"),
    )
    titles = t.survey_forms.select(F.col("title").alias("survey_name")).filter(F.col("survey_name").isNotNull())
    return per_name.join(titles, "survey_name", "left_anti")


@dataclass(frozen=True)
class Ingested:
    """Responses built from a batch of submissions, the refused submissions and the tables
    with the responses appended."""

    responses: DataFrame
    rejects: DataFrame
    tables: Tables


def _answer_slots(questions: DataFrame) -> DataFrame:
    """The questions whose answers reach a response.

    For a standard field only the form's lowest (sort_order, id) question counts; the
    answers of others sharing that field are lost. Every other question adds its answer
    to the flattened text under its own key.
    """
    keyed = classify_questions(questions).withColumn("__order", _question_order())
    standard = keyed.filter(F.col("answer_key").isin(STANDARD_FIELDS))
    first = standard.groupBy("survey_form_id", "answer_key").agg(F.min("__order").alias("__order"))
    kept = standard.join(first, ["survey_form_id", "answer_key", "__order"], "left_semi")
    custom = keyed.filter(~F.col("answer_key").isin(STANDARD_FIELDS) | F.col("answer_key").isNull())
    return kept.unionByName(custom).select(
        F.col("id").alias("question_id"),
        F.col("survey_form_id").alias("form_id"),
        "answer_key",
        F.col("answer_key").isin(STANDARD_FIELDS).alias("__standard"),
        "__order",
        "question_text",
    )


def responses_from_submissions(t: Tables, submissions: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(responses without ids, rejects) for a batch of submissions and answers.

    Copies of a submission or an answer count once. A submission naming no existing form is
    refused. Answers are never stripped; a missing or NULL answer is ''.
    """
    subs = submissions.select("submission_id", "form_id", "submitted_at").dropDuplicates(["submission_id"])
    forms = t.survey_forms.select(F.col("id").alias("form_id"), F.col("title").alias("survey_name"))
    rejects = subs.join(forms, "form_id", "left_anti").select(
        "submission_id", "form_id", F.lit("unknown_form").alias("reason")
    )
    accepted = subs.join(forms, "form_id")

    # Copies need no shuffle of their own: the aggregates below take equal answers as one.
    given = answers.select("submission_id", "question_id", "answer")
    slots = _answer_slots(t.survey_questions)
    answered = (
        given.join(accepted.select("submission_id", "form_id"), "submission_id")
        .join(slots, ["question_id", "form_id"])
        .withColumn("answer", F.coalesce(F.col("answer"), F.lit("")))
    )
    own = ~F.col("__standard") & (F.col("answer") != "")
    per_submission = answered.groupBy("submission_id").agg(
        *[F.max(F.when(F.col("answer_key") == k, F.col("answer"))).alias(k) for k in STANDARD_FIELDS],
        F.collect_set(
            F.when(own, F.struct(F.col("__order").alias("o"), F.concat_ws(": ", "question_text", "answer").alias("text")))
        ).alias("__own"),
    )
    filled = [F.coalesce(F.col(k), F.lit("")).alias(k) for k in STANDARD_FIELDS]
    responses = accepted.join(per_submission, "submission_id", "left").select(
        "submission_id", "survey_name",
        F.date_format("submitted_at", "yyyy-MM-dd HH:mm:ss").alias("response_time"),
        *filled, "__own",
    )
    standard_values = F.filter(F.array(*[F.col(k) for k in STANDARD_FIELDS]), lambda v: v != "")
    own_values = F.coalesce(
        F.transform(F.array_sort("__own"), lambda x: x["text"]), F.array().cast("array<string>")
    )
    responses = responses.withColumn(
        "raw_answers", F.array_join(F.concat(standard_values, own_values), RAW_SEPARATOR)
    ).drop("__own")
    return responses, rejects


def ingest_survey_submissions(t: Tables, submissions: DataFrame, answers: DataFrame) -> Ingested:
    """Stores a batch of submissions as responses with ids above the current largest.

    Ids follow the submission id among accepted submissions; the response's survey name is
    its form's current title.
    """
    responses, rejects = responses_from_submissions(t, submissions, answers)
    numbered = assign_ids(responses, high_water(t.surveys), [F.col("submission_id").asc()])
    numbered = numbered.select("id", "submission_id", "survey_name", "response_time", *STANDARD_FIELDS, "raw_answers")
    surveys = t.surveys.unionByName(conform(numbered, "surveys"))
    return Ingested(numbered, rejects, t.with_tables(surveys=surveys))


def survey_results(t: Tables, submissions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per question and distinct answer: how many submissions gave it, and their share.

    Answers are compared in lower case without surrounding white space. Every submission of a
    form answers each of its questions; a missing or NULL answer is ''. Those are counted as the
    submissions that are left over, so no row is made for them. Copies count once, and answers
    to questions of other forms are ignored.
    """
    forms = t.survey_forms.select(F.col("id").alias("form_id"))
    posted = submissions.select("submission_id", "form_id").distinct().join(forms, "form_id", "left_semi")
    totals = posted.groupBy("form_id").agg(F.count(F.lit(1)).alias("total"))
    questions = t.survey_questions.select(F.col("id").alias("question_id"), F.col("survey_form_id").alias("form_id"), "question_text")
    given = answers.select("submission_id", "question_id", strip_text(F.lower("answer")).alias("answer")).where("answer != ''")
    counts = given.distinct().join(posted, "submission_id").join(questions.drop("question_text"), ["question_id", "form_id"], "left_semi")
    counts = counts.groupBy("question_id", "answer").agg(F.count(F.lit(1)).alias("answer_count"))
    answered = counts.groupBy("question_id").agg(F.sum("answer_count").alias("answered"))
    asked = questions.join(totals, "form_id")
    blank = asked.join(answered, "question_id", "left").select(
        "question_id", F.lit("").alias("answer"), (F.col("total") - F.coalesce("answered", F.lit(0))).alias("answer_count"))
    return asked.join(counts.unionByName(blank.where("answer_count > 0")), "question_id").select(
        "form_id", "question_id", "question_text", "answer", "answer_count", (F.col("answer_count") / F.col("total")).alias("answer_share"))
