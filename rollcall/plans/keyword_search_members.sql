-- Members any of whose directory fields match the search, unchanged.
SELECT * FROM members
WHERE SEARCH(full_name_en, phone, city, work, studied_where, full_name_ar, email, birth_date, field_of_study)
