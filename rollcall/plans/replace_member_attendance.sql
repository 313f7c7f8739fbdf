-- New attendance of members rebuilt from their latest edit's picks: one whole-event row per
-- picked event (repeats kept) and one row per distinct existing picked session, counted.
WITH edits AS (
    SELECT seq, ANY_VALUE(member_id) AS member_id, ANY_VALUE(event_ids) AS event_ids,
           ANY_VALUE(session_ids) AS session_ids
    FROM member_changes WHERE action = 'edit' GROUP BY seq
), latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM edits
        WHERE member_id IN (SELECT id FROM members)
    ) WHERE rn = 1
), picked AS (
    SELECT seq, unnest(event_ids) AS event_id FROM latest
), bad AS (
    SELECT DISTINCT seq FROM picked p WHERE NOT EXISTS (SELECT 1 FROM org_events e WHERE e.id = p.event_id)
), replaced AS (
    SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.seq = l.seq)
), sessions_picked AS (
    SELECT DISTINCT member_id, session_id FROM (SELECT member_id, unnest(session_ids) AS session_id FROM replaced)
), new_rows AS (
    SELECT member_id, unnest(event_ids) AS event_id, CAST(NULL AS BIGINT) AS session_id FROM replaced
    UNION ALL
    SELECT p.member_id, s.event_id, s.id FROM sessions_picked p JOIN event_sessions s ON s.id = p.session_id
)
SELECT member_id, event_id, session_id, 'Present' AS status, CAST(COUNT(*) AS BIGINT) AS row_count
FROM new_rows GROUP BY member_id, event_id, session_id
