WITH kept_books AS (
    SELECT * FROM books
    WHERE author_id IN (SELECT author_id FROM authors) AND genre_id IN (SELECT genre_id FROM genres)
        AND publisher_id IN (SELECT publisher_id FROM publishers)
), kept_loans AS (
    SELECT * FROM loans
    WHERE book_id IN (SELECT book_id FROM kept_books) AND reader_id IN (SELECT reader_id FROM readers)
), kept_fines AS (
    SELECT * FROM fines WHERE loan_id IN (SELECT loan_id FROM kept_loans)
), measured (table_name, names, row_count, filled, different) AS (
    SELECT 'authors', ['author_id', 'first_name', 'last_name', 'country', 'birth_year'],
        count(*), [unpack(count(COLUMNS(*)))], [unpack(count(DISTINCT COLUMNS(*)))]
    FROM authors
    UNION ALL
    SELECT 'genres', ['genre_id', 'genre_name'],
        count(*), [unpack(count(COLUMNS(*)))], [unpack(count(DISTINCT COLUMNS(*)))]
    FROM genres
    UNION ALL
    SELECT 'publishers', ['publisher_id', 'publisher_name', 'country'],
        count(*), [unpack(count(COLUMNS(*)))], [unpack(count(DISTINCT COLUMNS(*)))]
    FROM publishers
    UNION ALL
    SELECT 'books',
        ['book_id', 'title', 'author_id', 'genre_id', 'publisher_id', 'publish_year', 'isbn', 'total_copies'],
        count(*), [unpack(count(COLUMNS(*)))], [unpack(count(DISTINCT COLUMNS(*)))]
    FROM kept_books
    UNION ALL
    SELECT 'readers', ['reader_id', 'first_name', 'last_name', 'email', 'phone', 'registration_date'],
        count(*), [unpack(count(COLUMNS(*)))], [unpack(count(DISTINCT COLUMNS(*)))]
    FROM readers
    UNION ALL
    SELECT 'loans', ['loan_id', 'book_id', 'reader_id', 'loan_date', 'due_date', 'return_date', 'status'],
        count(*), [unpack(count(COLUMNS(*)))], [unpack(count(DISTINCT COLUMNS(*)))]
    FROM kept_loans
    UNION ALL
    SELECT 'fines', ['fine_id', 'loan_id', 'amount', 'issued_date', 'paid'],
        count(*), [unpack(count(COLUMNS(*)))], [unpack(count(DISTINCT COLUMNS(*)))]
    FROM kept_fines
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position, row_count,
    row_count - unnest(filled) AS null_count, unnest(different) AS distinct_count
FROM measured
