-- Per member, the event ids of full-event rows and the session ids of session rows, as
-- sorted text with repeats.
WITH picks AS (
    SELECT member_id,
           list_sort(list(CAST(event_id AS VARCHAR)) FILTER (WHERE session_id IS NULL)) AS event_ids,
           list_sort(list(CAST(session_id AS VARCHAR)) FILTER (WHERE session_id IS NOT NULL)) AS session_ids
    FROM attendance GROUP BY member_id
)
SELECT m.id AS member_id,
       COALESCE(p.event_ids, CAST([] AS VARCHAR[])) AS event_ids,
       COALESCE(p.session_ids, CAST([] AS VARCHAR[])) AS session_ids
FROM members m LEFT JOIN picks p ON p.member_id = m.id
