-- Every question with the standard field its answer feeds, by the first matching rule.
SELECT id, survey_form_id, question_text, sort_order,
       CASE
           WHEN contains(lower(question_text), 'name') THEN 'full_name'
           WHEN contains(lower(question_text), 'phone') OR contains(lower(question_text), 'mobile') THEN 'phone'
           WHEN contains(lower(question_text), 'birth') THEN 'birth_date'
           WHEN contains(lower(question_text), 'gender') THEN 'gender'
           WHEN contains(lower(question_text), 'city') OR contains(lower(question_text), 'area') THEN 'city'
           WHEN contains(lower(question_text), 'status') THEN 'current_status'
           WHEN contains(lower(question_text), 'university') OR contains(lower(question_text), 'school') THEN 'university_school'
           WHEN contains(lower(question_text), 'field') OR contains(lower(question_text), 'work') THEN 'field_work'
           WHEN contains(lower(question_text), 'english') THEN 'english_level'
           WHEN contains(lower(question_text), 'interest') OR contains(lower(question_text), 'why') THEN 'interest_reason'
           WHEN contains(lower(question_text), 'attended') OR contains(lower(question_text), 'before') THEN 'attended_before'
           WHEN contains(lower(question_text), 'learn') THEN 'learn_most'
           WHEN contains(lower(question_text), 'hear') OR contains(lower(question_text), 'heard') THEN 'heard_from'
           ELSE field_key
       END AS answer_key
FROM survey_questions
