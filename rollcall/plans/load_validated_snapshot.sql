-- Every row breaking a required-column, unique-key or reference rule, once per rule and column.
SELECT 'members' AS table_name, id AS row_id, 'required' AS rule, 'id' AS column_name FROM members WHERE id IS NULL
UNION ALL SELECT 'members', id, 'required', 'full_name_en' FROM members WHERE full_name_en IS NULL
UNION ALL SELECT 'org_events', id, 'required', 'id' FROM org_events WHERE id IS NULL
UNION ALL SELECT 'org_events', id, 'required', 'name' FROM org_events WHERE name IS NULL
UNION ALL SELECT 'event_sessions', id, 'required', 'id' FROM event_sessions WHERE id IS NULL
UNION ALL SELECT 'event_sessions', id, 'required', 'event_id' FROM event_sessions WHERE event_id IS NULL
UNION ALL SELECT 'event_sessions', id, 'required', 'name' FROM event_sessions WHERE name IS NULL
UNION ALL SELECT 'attendance', id, 'required', 'id' FROM attendance WHERE id IS NULL
UNION ALL SELECT 'attendance', id, 'required', 'member_id' FROM attendance WHERE member_id IS NULL
UNION ALL SELECT 'attendance', id, 'required', 'event_id' FROM attendance WHERE event_id IS NULL
UNION ALL SELECT 'surveys', id, 'required', 'id' FROM surveys WHERE id IS NULL
UNION ALL SELECT 'survey_forms', id, 'required', 'id' FROM survey_forms WHERE id IS NULL
UNION ALL SELECT 'survey_forms', id, 'required', 'title' FROM survey_forms WHERE title IS NULL
UNION ALL SELECT 'survey_questions', id, 'required', 'id' FROM survey_questions WHERE id IS NULL
UNION ALL SELECT 'survey_questions', id, 'required', 'survey_form_id' FROM survey_questions WHERE survey_form_id IS NULL
UNION ALL SELECT 'survey_questions', id, 'required', 'question_text' FROM survey_questions WHERE question_text IS NULL
UNION ALL SELECT 'survey_questions', id, 'required', 'field_key' FROM survey_questions WHERE field_key IS NULL
UNION ALL SELECT 'admins', id, 'required', 'id' FROM admins WHERE id IS NULL
UNION ALL SELECT 'admins', id, 'required', 'username' FROM admins WHERE username IS NULL
UNION ALL SELECT 'admins', id, 'required', 'password_hash' FROM admins WHERE password_hash IS NULL
UNION ALL SELECT 'admins', a.id, 'duplicate_key', 'username' FROM admins a
    WHERE EXISTS (SELECT 1 FROM admins b WHERE b.username = a.username AND b.id < a.id)
UNION ALL SELECT 'org_events', a.id, 'duplicate_key', 'code' FROM org_events a
    WHERE EXISTS (SELECT 1 FROM org_events b WHERE b.code = a.code AND b.id < a.id)
UNION ALL SELECT 'attendance', a.id, 'duplicate_key', 'member_id' FROM attendance a
    WHERE EXISTS (SELECT 1 FROM attendance b WHERE b.member_id = a.member_id AND b.event_id = a.event_id
                  AND b.session_id = a.session_id AND b.id < a.id)
UNION ALL SELECT 'event_sessions', id, 'broken_reference', 'event_id' FROM event_sessions c
    WHERE event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM org_events p WHERE p.id = c.event_id)
UNION ALL SELECT 'attendance', id, 'broken_reference', 'member_id' FROM attendance c
    WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.id = c.member_id)
UNION ALL SELECT 'attendance', id, 'broken_reference', 'event_id' FROM attendance c
    WHERE event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM org_events p WHERE p.id = c.event_id)
UNION ALL SELECT 'attendance', id, 'broken_reference', 'session_id' FROM attendance c
    WHERE session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM event_sessions p WHERE p.id = c.session_id)
UNION ALL SELECT 'survey_questions', id, 'broken_reference', 'survey_form_id' FROM survey_questions c
    WHERE survey_form_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey_forms p WHERE p.id = c.survey_form_id)
