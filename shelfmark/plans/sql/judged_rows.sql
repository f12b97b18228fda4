WITH source_rows AS (
    SELECT 'authors' AS table_name, author_id AS row_key, concat(first_name, last_name, country) AS texts FROM authors
    UNION ALL BY NAME SELECT 'genres' AS table_name, genre_id AS row_key, genre_name AS texts FROM genres
    UNION ALL BY NAME
    SELECT 'publishers' AS table_name, publisher_id AS row_key, concat(publisher_name, country) AS texts FROM publishers
    UNION ALL BY NAME
    SELECT 'books' AS table_name, book_id AS row_key, concat(title, isbn) AS texts, author_id, genre_id, publisher_id
    FROM books
    UNION ALL BY NAME
    SELECT 'readers' AS table_name, reader_id AS row_key, concat(first_name, last_name, email, phone) AS texts
    FROM readers
    UNION ALL BY NAME SELECT 'loans' AS table_name, loan_id AS row_key, status AS texts, book_id, reader_id FROM loans
    UNION ALL BY NAME SELECT 'fines' AS table_name, fine_id AS row_key, loan_id FROM fines
), verdicts AS (
    SELECT table_name, row_key, bool_or(rule <> 'unsound_parent') AS is_invalid
    FROM (${audit_stored_rows}) GROUP BY ALL
)
SELECT *, is_invalid IS NULL AS is_sound FROM source_rows LEFT JOIN verdicts USING (table_name, row_key)
