-- Every attendance row with existing member and event, with session details.
SELECT a.id AS attendance_id, m.full_name_en, m.phone, e.name AS event_name, e.event_date,
       s.name AS session_name, s.session_date,
       COALESCE(NULLIF(s.name, ''), 'Full event') AS session_label,
       COALESCE(NULLIF(s.session_date, ''), NULLIF(e.event_date, ''), '') AS effective_date,
       CAST(ROW_NUMBER() OVER (ORDER BY e.name ASC NULLS FIRST, s.session_date ASC NULLS FIRST,
                                        m.full_name_en ASC NULLS FIRST, a.id) AS BIGINT) AS position
FROM attendance a
JOIN members m ON m.id = a.member_id
JOIN org_events e ON e.id = a.event_id
LEFT JOIN event_sessions s ON s.id = a.session_id
WHERE SEARCH(m.full_name_en, e.name, s.name)
