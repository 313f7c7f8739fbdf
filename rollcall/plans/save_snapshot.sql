-- Rows written per table, in write order (parents before children).
SELECT 'admins' AS table_name, 1 AS write_order, CAST(COUNT(*) AS BIGINT) AS written_rows FROM admins
UNION ALL SELECT 'members', 2, COUNT(*) FROM members
UNION ALL SELECT 'org_events', 3, COUNT(*) FROM org_events
UNION ALL SELECT 'event_sessions', 4, COUNT(*) FROM event_sessions
UNION ALL SELECT 'attendance', 5, COUNT(*) FROM attendance
UNION ALL SELECT 'surveys', 6, COUNT(*) FROM surveys
UNION ALL SELECT 'survey_forms', 7, COUNT(*) FROM survey_forms
UNION ALL SELECT 'survey_questions', 8, COUNT(*) FROM survey_questions
