-- Every session with the distinct members of the rows naming it, whatever their event.
WITH counts AS (
    SELECT session_id, COUNT(DISTINCT member_id) AS attendee_count
    FROM attendance WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT s.event_id, s.id, s.name, s.session_date,
       CAST(COALESCE(c.attendee_count, 0) AS BIGINT) AS attendee_count,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.event_id ORDER BY s.session_date ASC NULLS FIRST,
                                                          s.name ASC NULLS FIRST, s.id) AS BIGINT) AS position
FROM event_sessions s LEFT JOIN counts c ON c.session_id = s.id
