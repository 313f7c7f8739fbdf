-- Per existing event, each existing member with rows under that event id, their record
-- count and sorted session names (repeats kept), numbered by name within the event.
WITH rows AS (
    SELECT a.event_id, a.member_id, COALESCE(s.name, 'Full event') AS session_name
    FROM attendance a LEFT JOIN event_sessions s ON s.id = a.session_id
    WHERE a.event_id IN (SELECT id FROM org_events)
), per_member AS (
    SELECT event_id, member_id, COUNT(*) AS attendance_count,
           string_agg(session_name, ', ' ORDER BY session_name) AS session_names
    FROM rows GROUP BY event_id, member_id
), listed AS (
    SELECT p.event_id, p.member_id, m.full_name_en, CAST(p.attendance_count AS BIGINT) AS attendance_count,
           p.session_names,
           COALESCE(NULLIF(m.work, ''), NULLIF(m.field_of_study, ''), '') AS work_or_field
    FROM per_member p JOIN members m ON m.id = p.member_id
    WHERE SEARCH(m.full_name_en, m.phone, m.city, m.work, m.studied_where)
)
SELECT *,
       CAST(ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY full_name_en ASC NULLS FIRST, member_id) AS BIGINT) AS position,
       CAST(COUNT(*) OVER (PARTITION BY event_id) AS BIGINT) AS attendee_total
FROM listed
