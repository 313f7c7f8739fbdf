-- Members after their last accepted edit post, with the events and sessions picked there.
WITH posts AS (
    SELECT DISTINCT * FROM member_changes WHERE action = 'edit' AND member_id IN (SELECT id FROM members)
), accepted AS (
    SELECT * FROM posts
    WHERE list_has_all((SELECT list(id) FROM org_events), list_filter(COALESCE(event_ids, []), lambda x: x IS NOT NULL))
    QUALIFY ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY seq DESC) = 1
)
SELECT a.member_id AS id, seq,
       COALESCE(a.full_name_en, '') AS full_name_en, COALESCE(a.full_name_ar, '') AS full_name_ar, COALESCE(a.phone, '') AS phone,
       COALESCE(a.email, '') AS email, COALESCE(a.birth_date, '') AS birth_date, COALESCE(a.gender, '') AS gender,
       COALESCE(a.city, '') AS city, COALESCE(a.current_status, '') AS current_status, COALESCE(a.studied_where, '') AS studied_where,
       COALESCE(a.field_of_study, '') AS field_of_study, COALESCE(a.work, '') AS work, COALESCE(a.english_level, '') AS english_level,
       COALESCE(a.notes, '') AS notes, m.created_at,
       list_sort(list_filter(COALESCE(event_ids, []), lambda x: x IS NOT NULL)) AS event_ids,
       COALESCE((SELECT list(s.id ORDER BY s.id) FROM event_sessions s WHERE list_contains(a.session_ids, s.id)), []) AS session_ids
FROM accepted a JOIN members m ON m.id = a.member_id
