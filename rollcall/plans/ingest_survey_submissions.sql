-- Posted submissions of existing forms as stored responses: the 13 standard fields from each
-- field's first question, and every non-empty answer flattened into one text.
WITH keyed AS (
SELECT id, survey_form_id, question_text, sort_order,
       CASE
           WHEN contains(lower(question_text), 'name') THEN 'full_name'
           WHEN contains(lower(question_text), 'phone') OR contains(lower(question_text), 'mobile') THEN 'phone'
           WHEN contains(lower(question_text), 'birth') THEN 'birth_date'
           WHEN contains(lower(question_text), 'gender') THEN 'gender'
           WHEN contains(lower(question_text), 'city') OR contains(lower(question_text), 'area') THEN 'city'
           WHEN contains(lower(question_text), 'status') THEN 'current_status'
           WHEN contains(lower(question_text), 'university') OR contains(lower(question_text), 'school') THEN 'university_school'
           WHEN contains(lower(question_text), 'field') OR contains(lower(question_text), 'work') THEN 'field_work'
           WHEN contains(lower(question_text), 'english') THEN 'english_level'
           WHEN contains(lower(question_text), 'interest') OR contains(lower(question_text), 'why') THEN 'interest_reason'
           WHEN contains(lower(question_text), 'attended') OR contains(lower(question_text), 'before') THEN 'attended_before'
           WHEN contains(lower(question_text), 'learn') THEN 'learn_most'
           WHEN contains(lower(question_text), 'hear') OR contains(lower(question_text), 'heard') THEN 'heard_from'
           ELSE field_key
       END AS answer_key
FROM survey_questions
)
, standard AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY survey_form_id, answer_key ORDER BY sort_order ASC NULLS FIRST, id) AS rn
    FROM keyed
    WHERE answer_key IN ('full_name', 'phone', 'birth_date', 'gender', 'city', 'current_status',
                         'university_school', 'field_work', 'english_level', 'interest_reason',
                         'attended_before', 'learn_most', 'heard_from')
), slots AS (
    SELECT id, survey_form_id, answer_key, TRUE AS is_standard, sort_order, question_text FROM standard WHERE rn = 1
    UNION ALL
    SELECT id, survey_form_id, answer_key, FALSE, sort_order, question_text FROM keyed
    WHERE answer_key NOT IN ('full_name', 'phone', 'birth_date', 'gender', 'city', 'current_status',
                             'university_school', 'field_work', 'english_level', 'interest_reason',
                             'attended_before', 'learn_most', 'heard_from')
), subs AS (
    SELECT DISTINCT submission_id, form_id, submitted_at FROM form_submissions
), accepted AS (
    SELECT s.submission_id, s.form_id, s.submitted_at, f.title AS survey_name
    FROM subs s JOIN survey_forms f ON f.id = s.form_id
), given AS (
    SELECT DISTINCT submission_id, question_id, answer FROM form_answers
), answered AS (
    SELECT a.submission_id, q.answer_key, q.is_standard, q.sort_order, q.id, q.question_text,
           COALESCE(g.answer, '') AS answer
    FROM accepted a
    JOIN given g ON g.submission_id = a.submission_id
    JOIN slots q ON q.id = g.question_id AND q.survey_form_id = a.form_id
), per_submission AS (
    SELECT submission_id,
           MAX(CASE WHEN answer_key = 'full_name' THEN answer END) AS full_name,
           MAX(CASE WHEN answer_key = 'phone' THEN answer END) AS phone,
           MAX(CASE WHEN answer_key = 'birth_date' THEN answer END) AS birth_date,
           MAX(CASE WHEN answer_key = 'gender' THEN answer END) AS gender,
           MAX(CASE WHEN answer_key = 'city' THEN answer END) AS city,
           MAX(CASE WHEN answer_key = 'current_status' THEN answer END) AS current_status,
           MAX(CASE WHEN answer_key = 'university_school' THEN answer END) AS university_school,
           MAX(CASE WHEN answer_key = 'field_work' THEN answer END) AS field_work,
           MAX(CASE WHEN answer_key = 'english_level' THEN answer END) AS english_level,
           MAX(CASE WHEN answer_key = 'interest_reason' THEN answer END) AS interest_reason,
           MAX(CASE WHEN answer_key = 'attended_before' THEN answer END) AS attended_before,
           MAX(CASE WHEN answer_key = 'learn_most' THEN answer END) AS learn_most,
           MAX(CASE WHEN answer_key = 'heard_from' THEN answer END) AS heard_from,
           string_agg(CASE WHEN NOT is_standard AND answer <> '' THEN question_text || ': ' || answer END,
                      ' | ' ORDER BY sort_order ASC NULLS FIRST, id) AS own_answers
    FROM answered GROUP BY submission_id
), filled AS (
    SELECT a.submission_id, a.survey_name, strftime(a.submitted_at, '%Y-%m-%d %H:%M:%S') AS response_time,
           COALESCE(p.full_name, '') AS full_name, COALESCE(p.phone, '') AS phone,
           COALESCE(p.birth_date, '') AS birth_date, COALESCE(p.gender, '') AS gender,
           COALESCE(p.city, '') AS city, COALESCE(p.current_status, '') AS current_status,
           COALESCE(p.university_school, '') AS university_school, COALESCE(p.field_work, '') AS field_work,
           COALESCE(p.english_level, '') AS english_level, COALESCE(p.interest_reason, '') AS interest_reason,
           COALESCE(p.attended_before, '') AS attended_before, COALESCE(p.learn_most, '') AS learn_most,
           COALESCE(p.heard_from, '') AS heard_from, p.own_answers
    FROM accepted a LEFT JOIN per_submission p ON p.submission_id = a.submission_id
)
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM surveys) + ROW_NUMBER() OVER (ORDER BY submission_id) AS BIGINT) AS id,
       submission_id, survey_name, response_time, full_name, phone, birth_date, gender, city,
       current_status, university_school, field_work, english_level, interest_reason,
       attended_before, learn_most, heard_from,
       concat_ws(' | ', NULLIF(full_name, ''), NULLIF(phone, ''), NULLIF(birth_date, ''), NULLIF(gender, ''),
                 NULLIF(city, ''), NULLIF(current_status, ''), NULLIF(university_school, ''),
                 NULLIF(field_work, ''), NULLIF(english_level, ''), NULLIF(interest_reason, ''),
                 NULLIF(attended_before, ''), NULLIF(learn_most, ''), NULLIF(heard_from, ''),
                 own_answers) AS raw_answers
FROM filled
