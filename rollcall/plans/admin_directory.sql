-- Accounts by username, without the password hash.
SELECT id, username, full_name, role, created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY username ASC NULLS FIRST, id) AS BIGINT) AS position
FROM admins
