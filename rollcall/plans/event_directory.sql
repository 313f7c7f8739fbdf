-- All event columns with distinct attendees and attendance records, by name.
WITH activity AS (
    SELECT event_id, COUNT(DISTINCT member_id) AS unique_attendees, COUNT(*) AS attendance_records
    FROM attendance GROUP BY event_id
)
SELECT e.id, e.code, e.name, e.event_date, e.location, e.event_type, e.notes,
       CAST(COALESCE(a.unique_attendees, 0) AS BIGINT) AS unique_attendees,
       CAST(COALESCE(a.attendance_records, 0) AS BIGINT) AS attendance_records,
       CAST(ROW_NUMBER() OVER (ORDER BY e.name ASC NULLS FIRST, e.id) AS BIGINT) AS position
FROM org_events e LEFT JOIN activity a ON a.event_id = e.id
