-- Sessions of existing events with the event's name, by event name, date and id.
SELECT s.id, s.event_id, s.name, s.session_date, s.notes, e.name AS event_name,
       CAST(ROW_NUMBER() OVER (ORDER BY e.name ASC NULLS FIRST, s.session_date ASC NULLS FIRST, s.id) AS BIGINT) AS position
FROM event_sessions s JOIN org_events e ON e.id = s.event_id
