-- Per existing event, its rows of existing members with session details, by session date.
SELECT a.event_id, a.id AS attendance_id, a.member_id, m.full_name_en, m.full_name_ar, m.phone,
       s.name AS session_name, COALESCE(NULLIF(s.name, ''), 'Full event') AS session_label,
       s.session_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.event_id ORDER BY COALESCE(s.session_date, ''),
                                   s.name ASC NULLS FIRST, m.full_name_en ASC NULLS FIRST, a.id) AS BIGINT) AS position
FROM attendance a
JOIN members m ON m.id = a.member_id
JOIN org_events e ON e.id = a.event_id
LEFT JOIN event_sessions s ON s.id = a.session_id
WHERE SEARCH(m.full_name_en, m.full_name_ar, m.phone, s.name)
