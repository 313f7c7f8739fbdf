-- Every session with all attendance rows naming it, repeats and other events included.
WITH counts AS (
    SELECT session_id, COUNT(*) AS attendance_count
    FROM attendance WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT s.event_id, s.id, s.name, s.session_date,
       CAST(COALESCE(c.attendance_count, 0) AS BIGINT) AS attendance_count,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.event_id ORDER BY s.session_date ASC NULLS FIRST,
                                                          s.name ASC NULLS FIRST, s.id) AS BIGINT) AS position
FROM event_sessions s LEFT JOIN counts c ON c.session_id = s.id
