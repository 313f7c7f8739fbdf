-- Per month: registrations, survey submissions, check-ins and the members behind them.
WITH marks AS (
    SELECT DISTINCT seq, strftime(marked_at, '%Y-%m') AS month, TRY_CAST(member_id AS BIGINT) AS member_id
    FROM attendance_marks WHERE regexp_full_match(member_id, '[0-9]+')
), visits AS (
    SELECT *, MIN(month) OVER (PARTITION BY member_id) AS first_month
    FROM marks WHERE member_id IN (SELECT id FROM members)
), parts AS (
    SELECT strftime(created_at, '%Y-%m') AS month, COUNT(*) AS n, 'new' AS kind FROM members GROUP BY 1
    UNION ALL
    SELECT strftime(submitted_at, '%Y-%m'), COUNT(DISTINCT submission_id), 'submission' FROM form_submissions GROUP BY 1
    UNION ALL SELECT month, COUNT(*), 'mark' FROM visits GROUP BY 1
    UNION ALL SELECT month, COUNT(DISTINCT member_id), 'active' FROM visits GROUP BY 1
    UNION ALL SELECT month, COUNT(DISTINCT member_id), 'first' FROM visits WHERE month = first_month GROUP BY 1
    UNION ALL SELECT month, COUNT(DISTINCT member_id), 'again' FROM visits WHERE month > first_month GROUP BY 1
)
SELECT month,
       CAST(COALESCE(SUM(n) FILTER (kind = 'new'), 0) AS BIGINT) AS new_members,
       CAST(COALESCE(SUM(n) FILTER (kind = 'submission'), 0) AS BIGINT) AS survey_submissions,
       CAST(COALESCE(SUM(n) FILTER (kind = 'mark'), 0) AS BIGINT) AS check_ins,
       CAST(COALESCE(SUM(n) FILTER (kind = 'active'), 0) AS BIGINT) AS active_members,
       CAST(COALESCE(SUM(n) FILTER (kind = 'first'), 0) AS BIGINT) AS first_time_members,
       CAST(COALESCE(SUM(n) FILTER (kind = 'again'), 0) AS BIGINT) AS returning_members
FROM parts WHERE month IS NOT NULL GROUP BY month
