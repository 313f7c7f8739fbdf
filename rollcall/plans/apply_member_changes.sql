-- Members after a batch of inserts, edits and deletes applied in seq order. A change is
-- refused when it picks an unknown event or names a member absent at that point; inserts take
-- ids above the largest in seq order, and the last accepted insert or edit sets the fields.
WITH changes AS (
    SELECT seq, ANY_VALUE(action) AS action, ANY_VALUE(member_id) AS member_id,
           ANY_VALUE(full_name_en) AS full_name_en, ANY_VALUE(full_name_ar) AS full_name_ar, ANY_VALUE(phone) AS phone, ANY_VALUE(email) AS email, ANY_VALUE(birth_date) AS birth_date, ANY_VALUE(gender) AS gender, ANY_VALUE(city) AS city, ANY_VALUE(current_status) AS current_status, ANY_VALUE(studied_where) AS studied_where, ANY_VALUE(field_of_study) AS field_of_study, ANY_VALUE(work) AS work, ANY_VALUE(english_level) AS english_level, ANY_VALUE(notes) AS notes,
           ANY_VALUE(event_ids) AS event_ids, ANY_VALUE(received_at) AS received_at
    FROM member_changes GROUP BY seq
), picked AS (
    SELECT seq, unnest(event_ids) AS event_id FROM changes WHERE action <> 'delete'
), bad AS (
    SELECT DISTINCT seq FROM picked p WHERE NOT EXISTS (SELECT 1 FROM org_events e WHERE e.id = p.event_id)
), checked AS (
    SELECT c.*, NOT EXISTS (SELECT 1 FROM bad b WHERE b.seq = c.seq) AS picks_ok FROM changes c
), inserts AS (
    SELECT *, (SELECT COALESCE(MAX(id), 0) FROM members) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
    FROM checked WHERE action = 'insert' AND picks_ok
), lifecycle AS (
    SELECT id AS member_id, CAST(NULL AS BIGINT) AS born FROM members
    UNION ALL SELECT new_id, seq FROM inserts
), named AS (
    SELECT c.*, l.born, l.member_id IS NOT NULL AS known
    FROM checked c LEFT JOIN lifecycle l ON l.member_id = c.member_id
    WHERE c.action IN ('edit', 'delete')
), ended AS (
    SELECT member_id, MIN(seq) AS ended FROM named
    WHERE action = 'delete' AND known AND (born IS NULL OR seq > born)
    GROUP BY member_id
), accepted_edits AS (
    SELECT n.* FROM named n LEFT JOIN ended e ON e.member_id = n.member_id
    WHERE n.action = 'edit' AND n.picks_ok AND n.known AND (n.born IS NULL OR n.seq > n.born)
      AND (e.ended IS NULL OR n.seq < e.ended)
), writes AS (
    SELECT new_id AS member_id, seq, full_name_en, full_name_ar, phone, email, birth_date, gender, city, current_status, studied_where, field_of_study, work, english_level, notes FROM inserts
    UNION ALL SELECT member_id, seq, full_name_en, full_name_ar, phone, email, birth_date, gender, city, current_status, studied_where, field_of_study, work, english_level, notes FROM accepted_edits
), last AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM writes) WHERE rn = 1
)
SELECT m.* FROM members m
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.member_id = m.id)
  AND NOT EXISTS (SELECT 1 FROM ended e WHERE e.member_id = m.id)
UNION ALL
SELECT l.member_id AS id,
           COALESCE(l.full_name_en, '') AS full_name_en,
           COALESCE(l.full_name_ar, '') AS full_name_ar,
           COALESCE(l.phone, '') AS phone,
           COALESCE(l.email, '') AS email,
           COALESCE(l.birth_date, '') AS birth_date,
           COALESCE(l.gender, '') AS gender,
           COALESCE(l.city, '') AS city,
           COALESCE(l.current_status, '') AS current_status,
           COALESCE(l.studied_where, '') AS studied_where,
           COALESCE(l.field_of_study, '') AS field_of_study,
           COALESCE(l.work, '') AS work,
           COALESCE(l.english_level, '') AS english_level,
           COALESCE(l.notes, '') AS notes,
       COALESCE(m.created_at, i.received_at) AS created_at
FROM last l
LEFT JOIN members m ON m.id = l.member_id
LEFT JOIN inserts i ON i.new_id = l.member_id
WHERE NOT EXISTS (SELECT 1 FROM ended e WHERE e.member_id = l.member_id)
