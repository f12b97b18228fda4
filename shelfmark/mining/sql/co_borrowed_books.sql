WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS size FROM (SELECT DISTINCT book_id, reader_id FROM loans)
), pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_readers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.reader_id = b.reader_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT *,
    (row_number() OVER best_first)::INTEGER AS position
FROM pairs
WINDOW best_first AS (PARTITION BY book_id ORDER BY similarity DESC, shared_readers DESC, other_book_id)
QUALIFY position <= 10
