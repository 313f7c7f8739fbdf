-- Members ranked by attendance rows, distinct events, name and id, with the sorted
-- distinct names of the existing events they attended.
WITH activity AS (
    SELECT member_id, COUNT(*) AS attendance_count, COUNT(DISTINCT event_id) AS event_count
    FROM attendance GROUP BY member_id
), names AS (
    SELECT member_id, string_agg(name, ',' ORDER BY name) AS events_attended
    FROM (SELECT DISTINCT a.member_id, e.name
          FROM attendance a JOIN org_events e ON e.id = a.event_id
          WHERE e.name IS NOT NULL) x
    GROUP BY member_id
), base AS (
    SELECT m.id, m.full_name_en, m.full_name_ar, m.phone, m.city, m.studied_where, m.work,
           CAST(COALESCE(a.attendance_count, 0) AS BIGINT) AS attendance_count,
           CAST(COALESCE(a.event_count, 0) AS BIGINT) AS event_count,
           n.events_attended
    FROM (SELECT * FROM members WHERE SEARCH(full_name_en, phone, city, work, studied_where)) m
    LEFT JOIN activity a ON a.member_id = m.id
    LEFT JOIN names n ON n.member_id = m.id
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY attendance_count DESC, event_count DESC,
                                           full_name_en ASC NULLS FIRST, id) AS BIGINT) AS activity_rank
FROM base
