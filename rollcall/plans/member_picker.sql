-- Members whose names and phone contain the search literally, by English name.
SELECT id, full_name_en, full_name_ar, phone,
       CAST(ROW_NUMBER() OVER (ORDER BY full_name_en ASC NULLS FIRST, id) AS BIGINT) AS position
FROM members
WHERE PICK()
