-- Searched responses newest first by response time as text.
SELECT id, survey_name, response_time, full_name, phone, city, university_school, field_work,
       interest_reason, learn_most, heard_from, raw_answers,
       CAST(ROW_NUMBER() OVER (ORDER BY response_time DESC NULLS LAST, full_name ASC NULLS FIRST, id) AS BIGINT) AS position
FROM surveys
WHERE SEARCH(full_name, phone, city, university_school, field_work, interest_reason, learn_most, heard_from)
