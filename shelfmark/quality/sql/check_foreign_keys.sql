WITH links (table_name, row_key, column_name, target) AS (
    SELECT 'books', book_id, unnest(['author_id', 'genre_id', 'publisher_id']),
        unnest([author_id, genre_id, publisher_id])
    FROM books
    UNION ALL
    SELECT 'incoming_books', line_id, unnest(['author_id', 'genre_id', 'publisher_id']),
        unnest([author_id, genre_id, publisher_id])
    FROM incoming_books
    UNION ALL SELECT 'loans', loan_id, unnest(['book_id', 'reader_id']), unnest([book_id, reader_id]) FROM loans
    UNION ALL
    SELECT 'incoming_loans', line_id, unnest(['book_id', 'reader_id']), unnest([book_id, reader_id]) FROM incoming_loans
    UNION ALL SELECT 'fines', fine_id, 'loan_id', loan_id FROM fines
    UNION ALL SELECT 'incoming_fines', line_id, 'loan_id', loan_id FROM incoming_fines
), stored_keys (column_name, target) AS (
    SELECT 'author_id', author_id FROM authors
    UNION ALL SELECT 'genre_id', genre_id FROM genres
    UNION ALL SELECT 'publisher_id', publisher_id FROM publishers
    UNION ALL SELECT 'book_id', book_id FROM books
    UNION ALL SELECT 'reader_id', reader_id FROM readers
    UNION ALL SELECT 'loan_id', loan_id FROM loans
)
SELECT table_name, 'foreign_key' AS rule, column_name, row_key
FROM links ANTI JOIN stored_keys USING (column_name, target)
WHERE target IS NOT NULL
