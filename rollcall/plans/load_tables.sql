-- Rows per table of the snapshot.
SELECT 'members' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM members
UNION ALL SELECT 'org_events', COUNT(*) FROM org_events
UNION ALL SELECT 'event_sessions', COUNT(*) FROM event_sessions
UNION ALL SELECT 'attendance', COUNT(*) FROM attendance
UNION ALL SELECT 'surveys', COUNT(*) FROM surveys
UNION ALL SELECT 'survey_forms', COUNT(*) FROM survey_forms
UNION ALL SELECT 'survey_questions', COUNT(*) FROM survey_questions
UNION ALL SELECT 'admins', COUNT(*) FROM admins
