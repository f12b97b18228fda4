WITH RECURSIVE contacts AS (
    SELECT reader_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM readers
    WHERE contains(email, '@')
    UNION ALL
    SELECT reader_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM readers WHERE length(digits) >= 7
), spokes AS (
    SELECT reader_id, min(reader_id) OVER (PARTITION BY contact) AS other FROM contacts
), links AS (
    FROM spokes UNION SELECT other, reader_id FROM spokes
), reached (reader_id, origin) AS (
    SELECT reader_id, reader_id FROM readers
    UNION
    SELECT other, origin FROM reached JOIN links USING (reader_id) WHERE origin < other
), members AS (
    SELECT reader_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT reader_id, group_id, count(*) OVER household AS group_size,
    coalesce(sum(unpaid) OVER household, 0)::DECIMAL(18, 2) AS group_unpaid_amount
FROM members LEFT JOIN (${unpaid_per_reader}) USING (reader_id)
WINDOW household AS (PARTITION BY group_id)
