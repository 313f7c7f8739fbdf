-- Per existing member, their rows under existing events, with session label and date.
WITH rows AS (
    SELECT a.member_id, a.id AS attendance_id, e.name AS event_name, e.event_date,
           s.name AS session_name, s.session_date, a.status,
           COALESCE(NULLIF(s.name, ''), 'Full event') AS session_label,
           COALESCE(NULLIF(s.session_date, ''), NULLIF(e.event_date, ''), '') AS effective_date
    FROM attendance a
    JOIN members m ON m.id = a.member_id
    JOIN org_events e ON e.id = a.event_id
    LEFT JOIN event_sessions s ON s.id = a.session_id
)
SELECT *,
       CAST(COUNT(*) OVER (PARTITION BY member_id) AS BIGINT) AS record_count,
       CAST(ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY event_name ASC NULLS FIRST,
                                                         session_date ASC NULLS FIRST, attendance_id) AS BIGINT) AS position
FROM rows
