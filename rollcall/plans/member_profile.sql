-- Every member with '-' for each NULL or '' profile field.
SELECT id, full_name_en,
       COALESCE(NULLIF(full_name_ar, ''), '-') AS full_name_ar,
       COALESCE(NULLIF(phone, ''), '-') AS phone,
       COALESCE(NULLIF(email, ''), '-') AS email,
       COALESCE(NULLIF(birth_date, ''), '-') AS birth_date,
       COALESCE(NULLIF(gender, ''), '-') AS gender,
       COALESCE(NULLIF(city, ''), '-') AS city,
       COALESCE(NULLIF(current_status, ''), '-') AS current_status,
       COALESCE(NULLIF(studied_where, ''), '-') AS studied_where,
       COALESCE(NULLIF(field_of_study, ''), '-') AS field_of_study,
       COALESCE(NULLIF(work, ''), '-') AS work,
       COALESCE(NULLIF(english_level, ''), '-') AS english_level,
       COALESCE(NULLIF(notes, ''), '-') AS notes
FROM members
