WITH ranked AS (
    SELECT *, count(*) FILTER (is_sound) OVER (PARTITION BY table_name ORDER BY row_key) AS place,
        count(*) FILTER (is_sound) OVER (PARTITION BY table_name) AS sound_rows
    FROM (${judged_rows})
), keyed AS (
    SELECT *, if(is_sound, place + if(table_name = 'genres', 0, (batch - 1) * sound_rows), NULL) AS new_id
    FROM (SELECT *, unnest([1, 2]) AS batch FROM ranked)
)
SELECT own.batch, own.table_name, own.row_key AS source_id,
    CASE WHEN NOT own.is_sound THEN 'rejected' WHEN own.table_name = 'genres' AND own.batch = 2 THEN 'matched'
        ELSE 'appended' END AS action,
    own.new_id, a.new_id AS author_id, g.new_id AS genre_id, p.new_id AS publisher_id, b.new_id AS book_id,
    r.new_id AS reader_id, l.new_id AS loan_id
FROM (SELECT *, if(is_sound, batch, NULL) AS written FROM keyed) own
LEFT JOIN keyed a ON a.batch = written AND a.table_name = 'authors' AND a.row_key = own.author_id
LEFT JOIN keyed g ON g.batch = written AND g.table_name = 'genres' AND g.row_key = own.genre_id
LEFT JOIN keyed p ON p.batch = written AND p.table_name = 'publishers' AND p.row_key = own.publisher_id
LEFT JOIN keyed b ON b.batch = written AND b.table_name = 'books' AND b.row_key = own.book_id
LEFT JOIN keyed r ON r.batch = written AND r.table_name = 'readers' AND r.row_key = own.reader_id
LEFT JOIN keyed l ON l.batch = written AND l.table_name = 'loans' AND l.row_key = own.loan_id
