-- Every event with exact distinct attendees and attendance records, by name.
WITH activity AS (
    SELECT event_id, COUNT(DISTINCT member_id) AS unique_attendees, COUNT(*) AS total_records
    FROM attendance GROUP BY event_id
)
SELECT e.id, e.name,
       CAST(COALESCE(a.unique_attendees, 0) AS BIGINT) AS unique_attendees,
       CAST(COALESCE(a.total_records, 0) AS BIGINT) AS total_records,
       CAST(ROW_NUMBER() OVER (ORDER BY e.name ASC NULLS FIRST, e.id) AS BIGINT) AS position
FROM org_events e LEFT JOIN activity a ON a.event_id = e.id
