-- Members with attendance rows, distinct events and work-or-field, by name.
WITH activity AS (
    SELECT member_id, COUNT(*) AS attendance_count, COUNT(DISTINCT event_id) AS event_count
    FROM attendance GROUP BY member_id
)
SELECT m.id, m.full_name_en, m.phone, m.city,
       CAST(COALESCE(a.attendance_count, 0) AS BIGINT) AS attendance_count,
       CAST(COALESCE(a.event_count, 0) AS BIGINT) AS event_count,
       COALESCE(NULLIF(m.work, ''), NULLIF(m.field_of_study, ''), '') AS work_or_field,
       CAST(ROW_NUMBER() OVER (ORDER BY m.full_name_en ASC NULLS FIRST, m.id) AS BIGINT) AS position
FROM (SELECT * FROM members WHERE SEARCH(full_name_en, phone, city, work, studied_where, full_name_ar, email, birth_date, field_of_study)) m
LEFT JOIN activity a ON a.member_id = m.id
