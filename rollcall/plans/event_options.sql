-- Events by name for pick lists.
SELECT id, name, event_date,
       CAST(ROW_NUMBER() OVER (ORDER BY name ASC NULLS FIRST, id) AS BIGINT) AS position
FROM org_events
