-- Attendance rows whose existing session belongs to another event.
SELECT a.id AS attendance_id, a.member_id, a.event_id, a.session_id, s.event_id AS session_event_id
FROM attendance a JOIN event_sessions s ON s.id = a.session_id
WHERE s.event_id <> a.event_id
