SELECT * FROM (
    SELECT 'incoming_readers', 'repeated', 'reader_id', line_id FROM incoming_readers
    QUALIFY count(reader_id) OVER (PARTITION BY reader_id) > 1
    UNION ALL
    SELECT 'incoming_readers', 'taken', 'reader_id', line_id FROM incoming_readers
    WHERE reader_id IN (SELECT reader_id FROM readers)
    UNION ALL
    SELECT 'incoming_books', 'repeated', 'book_id', line_id FROM incoming_books
    QUALIFY count(book_id) OVER (PARTITION BY book_id) > 1
    UNION ALL
    SELECT 'incoming_books', 'taken', 'book_id', line_id FROM incoming_books
    WHERE book_id IN (SELECT book_id FROM books)
    UNION ALL
    SELECT 'genres', 'repeated', 'genre_name', genre_id FROM genres
    QUALIFY count(*) OVER (PARTITION BY genre_name) > 1
) AS findings (table_name, rule, column_name, row_key)
