-- Each event's sessions by date text, then name, then id.
SELECT event_id, id, name, session_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY session_date ASC NULLS FIRST,
                                                       name ASC NULLS FIRST, id) AS BIGINT) AS position
FROM event_sessions
