-- Member and event pairs with two or more whole-event rows, with their ids ascending.
SELECT member_id, event_id, CAST(COUNT(*) AS BIGINT) AS row_count, list_sort(list(id)) AS attendance_ids
FROM attendance WHERE session_id IS NULL
GROUP BY member_id, event_id
HAVING COUNT(*) >= 2
