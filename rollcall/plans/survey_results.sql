-- Every submission answers each question of its form; a missing answer is ''.
WITH posted AS (
    SELECT DISTINCT submission_id, form_id FROM form_submissions WHERE form_id IN (SELECT id FROM survey_forms)
), given AS (
    SELECT DISTINCT submission_id, question_id, regexp_replace(lower(answer), '^[\s\x1c-\x1f\x{85}\p{Z}]+|[\s\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS answer
    FROM form_answers
), results AS (
    SELECT p.form_id, q.id AS question_id, q.question_text, COALESCE(g.answer, '') AS answer
    FROM posted p
    JOIN survey_questions q ON q.survey_form_id = p.form_id
    LEFT JOIN given g ON g.submission_id = p.submission_id AND g.question_id = q.id
)
SELECT form_id, question_id, question_text, answer, COUNT(*) AS answer_count,
       COUNT(*) / (SELECT COUNT(*) FROM posted p WHERE p.form_id = r.form_id)::DOUBLE AS answer_share
FROM results r GROUP BY form_id, question_id, question_text, answer
