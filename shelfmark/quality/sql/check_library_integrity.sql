WITH keys (table_name, row_count, min_id, max_id) AS (
    SELECT 'authors', count(*), min(author_id), max(author_id) FROM authors
    UNION ALL SELECT 'genres', count(*), min(genre_id), max(genre_id) FROM genres
    UNION ALL SELECT 'publishers', count(*), min(publisher_id), max(publisher_id) FROM publishers
    UNION ALL SELECT 'books', count(*), min(book_id), max(book_id) FROM books
    UNION ALL SELECT 'readers', count(*), min(reader_id), max(reader_id) FROM readers
    UNION ALL SELECT 'loans', count(*), min(loan_id), max(loan_id) FROM loans
    UNION ALL SELECT 'fines', count(*), min(fine_id), max(fine_id) FROM fines
)
SELECT keys.*, count(DISTINCT row_key) FILTER (rule <> 'unsound_parent') AS violations
FROM keys LEFT JOIN (${audit_stored_rows}) USING (table_name)
GROUP BY ALL
