-- Forms newest first with the responses whose survey name equals the title exactly.
WITH counts AS (
    SELECT survey_name, COUNT(*) AS response_count FROM surveys GROUP BY survey_name
)
SELECT f.id, f.title, f.created_at, CAST(COALESCE(c.response_count, 0) AS BIGINT) AS response_count,
       CAST(ROW_NUMBER() OVER (ORDER BY f.created_at DESC NULLS LAST, f.id) AS BIGINT) AS position
FROM survey_forms f LEFT JOIN counts c ON c.survey_name = f.title
