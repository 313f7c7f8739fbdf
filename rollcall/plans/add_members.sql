-- People added from insert posts, with the events and sessions that they picked.
WITH posts AS (
    SELECT DISTINCT * FROM member_changes WHERE action = 'insert'
), accepted AS (
    SELECT * FROM posts
    WHERE list_has_all((SELECT list(id) FROM org_events), list_filter(COALESCE(event_ids, []), lambda x: x IS NOT NULL))
)
SELECT seq, CAST((SELECT MAX(id) FROM members) + ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT) AS id,
       COALESCE(full_name_en, '') AS full_name_en, COALESCE(full_name_ar, '') AS full_name_ar, COALESCE(phone, '') AS phone,
       COALESCE(email, '') AS email, COALESCE(birth_date, '') AS birth_date, COALESCE(gender, '') AS gender,
       COALESCE(city, '') AS city, COALESCE(current_status, '') AS current_status, COALESCE(studied_where, '') AS studied_where,
       COALESCE(field_of_study, '') AS field_of_study, COALESCE(work, '') AS work, COALESCE(english_level, '') AS english_level,
       COALESCE(notes, '') AS notes, received_at AS created_at,
       list_sort(list_filter(COALESCE(event_ids, []), lambda x: x IS NOT NULL)) AS event_ids,
       COALESCE((SELECT list(s.id ORDER BY s.id) FROM event_sessions s WHERE list_contains(a.session_ids, s.id)), []) AS session_ids
FROM accepted a
