-- Per table and applicable rule, the number of rows breaking it.
SELECT 'members' AS table_name, 'required' AS rule,
       CAST(COUNT(*) FILTER (WHERE id IS NULL OR full_name_en IS NULL) AS BIGINT) AS violations FROM members
UNION ALL SELECT 'org_events', 'required', COUNT(*) FILTER (WHERE id IS NULL OR name IS NULL) FROM org_events
UNION ALL SELECT 'event_sessions', 'required',
       COUNT(*) FILTER (WHERE id IS NULL OR event_id IS NULL OR name IS NULL) FROM event_sessions
UNION ALL SELECT 'attendance', 'required',
       COUNT(*) FILTER (WHERE id IS NULL OR member_id IS NULL OR event_id IS NULL) FROM attendance
UNION ALL SELECT 'survey_forms', 'required', COUNT(*) FILTER (WHERE id IS NULL OR title IS NULL) FROM survey_forms
UNION ALL SELECT 'survey_questions', 'required',
       COUNT(*) FILTER (WHERE id IS NULL OR survey_form_id IS NULL OR question_text IS NULL OR field_key IS NULL) FROM survey_questions
UNION ALL SELECT 'admins', 'required',
       COUNT(*) FILTER (WHERE id IS NULL OR username IS NULL OR password_hash IS NULL) FROM admins
UNION ALL SELECT 'admins', 'duplicate_key', COUNT(*) FROM admins a
    WHERE EXISTS (SELECT 1 FROM admins b WHERE b.username = a.username AND b.id < a.id)
UNION ALL SELECT 'org_events', 'duplicate_key', COUNT(*) FROM org_events a
    WHERE EXISTS (SELECT 1 FROM org_events b WHERE b.code = a.code AND b.id < a.id)
UNION ALL SELECT 'attendance', 'duplicate_key', COUNT(*) FROM attendance a
    WHERE EXISTS (SELECT 1 FROM attendance b WHERE b.member_id = a.member_id AND b.event_id = a.event_id
                  AND b.session_id = a.session_id AND b.id < a.id)
UNION ALL SELECT 'event_sessions', 'broken_reference', COUNT(*) FROM event_sessions c
    WHERE event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM org_events p WHERE p.id = c.event_id)
UNION ALL SELECT 'attendance', 'broken_reference', COUNT(*) FROM attendance c
    WHERE (member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.id = c.member_id))
       OR (event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM org_events p WHERE p.id = c.event_id))
       OR (session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM event_sessions p WHERE p.id = c.session_id))
UNION ALL SELECT 'survey_questions', 'broken_reference', COUNT(*) FROM survey_questions c
    WHERE survey_form_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey_forms p WHERE p.id = c.survey_form_id)
