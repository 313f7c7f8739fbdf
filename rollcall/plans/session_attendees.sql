-- Per existing session, each attendance row of an existing member, repeats kept, by name.
SELECT a.session_id, a.id AS attendance_id, a.member_id, m.full_name_en, m.phone,
       COALESCE(NULLIF(m.work, ''), NULLIF(m.field_of_study, ''), '') AS work_or_field,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.session_id ORDER BY m.full_name_en ASC NULLS FIRST,
                                                            a.member_id, a.id) AS BIGINT) AS position
FROM attendance a JOIN members m ON m.id = a.member_id
WHERE a.session_id IN (SELECT id FROM event_sessions)
  AND SEARCH(m.full_name_en, m.phone, m.city, m.work, m.studied_where)
