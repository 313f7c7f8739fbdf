-- One row with the sizes of the five main tables.
SELECT (SELECT COUNT(*) FROM members) AS members,
       (SELECT COUNT(*) FROM org_events) AS events,
       (SELECT COUNT(*) FROM event_sessions) AS sessions,
       (SELECT COUNT(*) FROM attendance) AS attendance,
       (SELECT COUNT(*) FROM surveys) AS surveys
