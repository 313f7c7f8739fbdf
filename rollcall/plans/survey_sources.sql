-- Forms with a source link that is neither NULL nor ''.
SELECT id, title, source_link FROM survey_forms WHERE source_link <> ''
