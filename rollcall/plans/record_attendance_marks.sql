-- Check-ins added to attendance: valid marks, whole-event marks always, a session mark only
-- when its (member, event, session) is new to the table and to earlier marks.
WITH marks AS (
    SELECT DISTINCT seq, event_id, member_id AS member_text, session_id AS session_text FROM attendance_marks
), parsed AS (
    SELECT seq, event_id,
           CASE WHEN regexp_full_match(member_text, '[0-9]+') THEN TRY_CAST(member_text AS BIGINT) END AS member_id,
           CASE WHEN session_text IS NULL OR session_text = '' THEN NULL
                WHEN regexp_full_match(session_text, '[0-9]+') THEN TRY_CAST(session_text AS BIGINT) END AS session_id,
           (session_text IS NULL OR session_text = '') AS whole_event
    FROM marks
), valid AS (
    SELECT * FROM parsed p
    WHERE p.member_id IN (SELECT id FROM members)
      AND p.event_id IN (SELECT id FROM org_events)
      AND (p.whole_event OR p.session_id IN (SELECT id FROM event_sessions))
), firsts AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id, event_id, session_id ORDER BY seq) AS rn FROM valid
), added AS (
    SELECT seq, member_id, event_id, session_id FROM firsts f
    WHERE f.whole_event
       OR (f.rn = 1 AND NOT EXISTS (SELECT 1 FROM attendance a WHERE a.member_id = f.member_id
                                    AND a.event_id = f.event_id AND a.session_id = f.session_id))
)
SELECT seq, CAST((SELECT MAX(id) FROM attendance) + ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT) AS id,
       member_id, event_id, session_id, 'Present' AS status, CAST(NULL AS VARCHAR) AS notes
FROM added
