-- Each session of an existing event with that event and its attendee rows.
WITH counts AS (
    SELECT a.session_id, COUNT(*) AS attendee_rows
    FROM attendance a JOIN members m ON m.id = a.member_id
    WHERE a.session_id IN (SELECT id FROM event_sessions)
      AND SEARCH(m.full_name_en, m.phone, m.city, m.work, m.studied_where)
    GROUP BY a.session_id
)
SELECT s.id AS session_id, s.name AS session_name, s.session_date, s.event_id, e.name AS event_name,
       CAST(COALESCE(c.attendee_rows, 0) AS BIGINT) AS attendee_rows
FROM event_sessions s JOIN org_events e ON e.id = s.event_id
LEFT JOIN counts c ON c.session_id = s.id
