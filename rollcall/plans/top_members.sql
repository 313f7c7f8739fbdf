-- The twelve members with the most attendance rows, then by name and id.
WITH activity AS (
    SELECT member_id, COUNT(*) AS total_attendances, COUNT(DISTINCT event_id) AS total_events
    FROM attendance
    GROUP BY member_id
), ranked AS (
    SELECT m.id, m.full_name_en, m.phone,
           CAST(COALESCE(a.total_attendances, 0) AS BIGINT) AS total_attendances,
           CAST(COALESCE(a.total_events, 0) AS BIGINT) AS total_events
    FROM members m LEFT JOIN activity a ON a.member_id = m.id
)
SELECT id, full_name_en, phone, total_attendances, total_events,
       CAST(ROW_NUMBER() OVER (ORDER BY total_attendances DESC, full_name_en ASC NULLS FIRST, id ASC) AS BIGINT) AS position
FROM ranked
ORDER BY position
LIMIT 12
