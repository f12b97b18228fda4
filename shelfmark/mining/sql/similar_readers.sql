WITH histories AS (
    SELECT *, count(*) OVER (PARTITION BY reader_id) AS size FROM (SELECT DISTINCT book_id, reader_id FROM loans)
)
SELECT a.reader_id, b.reader_id AS other_reader_id, count(*) AS shared_books,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM histories a JOIN histories b ON a.book_id = b.book_id AND a.reader_id < b.reader_id
GROUP BY a.reader_id, b.reader_id, a.size, b.size
HAVING shared_books >= 3 AND similarity >= 0.2
