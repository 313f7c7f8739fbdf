-- Each form's questions numbered by sort_order (NULL first), then id.
SELECT survey_form_id, id, question_text, field_key, field_type, sort_order,
       CAST(ROW_NUMBER() OVER (PARTITION BY survey_form_id ORDER BY sort_order ASC NULLS FIRST, id) AS BIGINT) AS position
FROM survey_questions
