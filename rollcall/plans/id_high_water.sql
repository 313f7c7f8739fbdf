-- Per table, the largest id (1 when empty) and the next id.
WITH marks AS (
    SELECT 'members' AS table_name, COALESCE(MAX(id), 1) AS high_water FROM members
    UNION ALL SELECT 'org_events', COALESCE(MAX(id), 1) FROM org_events
    UNION ALL SELECT 'event_sessions', COALESCE(MAX(id), 1) FROM event_sessions
    UNION ALL SELECT 'attendance', COALESCE(MAX(id), 1) FROM attendance
    UNION ALL SELECT 'surveys', COALESCE(MAX(id), 1) FROM surveys
    UNION ALL SELECT 'survey_forms', COALESCE(MAX(id), 1) FROM survey_forms
    UNION ALL SELECT 'survey_questions', COALESCE(MAX(id), 1) FROM survey_questions
    UNION ALL SELECT 'admins', COALESCE(MAX(id), 1) FROM admins
)
SELECT table_name, CAST(high_water AS BIGINT) AS high_water, CAST(high_water + 1 AS BIGINT) AS next_id FROM marks
