WITH RECURSIVE cells (table_name, row_key, column_name, value) AS (
    SELECT 'authors', * FROM (SELECT author_id AS k, COLUMNS(*)::VARCHAR FROM authors)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE k)))
    UNION ALL SELECT 'genres', * FROM (SELECT genre_id AS k, COLUMNS(*)::VARCHAR FROM genres)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE k)))
    UNION ALL SELECT 'publishers', * FROM (SELECT publisher_id AS k, COLUMNS(*)::VARCHAR FROM publishers)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE k)))
    UNION ALL SELECT 'books', * FROM (SELECT book_id AS k, COLUMNS(*)::VARCHAR FROM books)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE k)))
    UNION ALL SELECT 'readers', * FROM (SELECT reader_id AS k, COLUMNS(*)::VARCHAR FROM readers)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE k)))
    UNION ALL SELECT 'loans', * FROM (SELECT loan_id AS k, COLUMNS(*)::VARCHAR FROM loans)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE k)))
    UNION ALL SELECT 'fines', * FROM (SELECT fine_id AS k, COLUMNS(*)::VARCHAR FROM fines)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE k)))
), ids AS (
    SELECT *, replace(column_name, '_id', 's') AS parent, value::BIGINT AS target
    FROM cells WHERE ends_with(column_name, '_id') AND value IS NOT NULL
), own (table_name, rule, column_name, row_key) AS (
    SELECT table_name, 'not_null', column_name, row_key FROM cells
    WHERE value IS NULL
        AND column_name NOT IN ('country', 'birth_year', 'publish_year', 'isbn', 'email', 'phone', 'return_date')
    UNION SELECT table_name, 'length', column_name, row_key FROM cells
    WHERE length(value) > CASE
        WHEN column_name IN ('first_name', 'last_name', 'country', 'genre_name') THEN 50
        WHEN column_name IN ('publisher_name', 'email') THEN 100
        WHEN column_name IN ('isbn', 'phone', 'status') THEN 20
        WHEN column_name = 'title' THEN 200 END
    UNION SELECT table_name, 'repeated', column_name, row_key FROM ids WHERE parent = table_name
    GROUP BY table_name, column_name, row_key HAVING count(*) > 1
    UNION SELECT 'genres', 'repeated', 'genre_name', later.genre_id
    FROM genres later JOIN genres USING (genre_name) WHERE later.genre_id > genres.genre_id
    UNION SELECT 'loans', 'allowed_value', 'status', loan_id FROM loans
    WHERE status NOT IN ('active', 'returned', 'overdue')
    UNION SELECT table_name, 'foreign_key', column_name, row_key
    FROM ids ANTI JOIN (SELECT parent, target FROM ids WHERE parent = table_name) USING (parent, target)
), reported AS (
    FROM own
    UNION SELECT ids.table_name, 'unsound_parent', ids.column_name, ids.row_key
    FROM ids JOIN reported ON parent = reported.table_name AND target = reported.row_key
    WHERE parent <> ids.table_name
)
FROM reported
