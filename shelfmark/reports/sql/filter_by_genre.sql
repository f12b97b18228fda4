SELECT * FROM (
    SELECT 'genres' AS table_name, genre_id AS row_key, genre_name FROM genres
    UNION ALL SELECT 'books', book_id, genre_name FROM books JOIN genres USING (genre_id)
    UNION ALL SELECT 'loans', loan_id, genre_name FROM (${loans_with_genre})
    UNION ALL SELECT 'fines', fine_id, genre_name FROM fines JOIN (${loans_with_genre}) USING (loan_id)
)
WHERE genre_name IN ('Морские хроники', 'Звёздные саги')
