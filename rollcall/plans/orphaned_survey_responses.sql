-- Responses whose survey name equals no form title, grouped by that name (NULL too).
SELECT survey_name, CAST(COUNT(*) AS BIGINT) AS response_count, MAX(response_time) AS latest_response_time
FROM surveys s
WHERE NOT EXISTS (SELECT 1 FROM survey_forms f WHERE f.title = s.survey_name)
GROUP BY survey_name
