SELECT table_name, 'not_null' AS rule, column_name, row_key
FROM (
    SELECT 'incoming_readers', line_id, unnest(['first_name', 'last_name', 'registration_date']),
        unnest([nullif(first_name, ''), nullif(last_name, ''), registration_date])
    FROM incoming_readers
    UNION ALL
    SELECT 'incoming_books', line_id, unnest(['title', 'author_id', 'genre_id', 'publisher_id', 'total_copies']),
        unnest([nullif(title, ''), author_id::TEXT, genre_id::TEXT, publisher_id::TEXT, total_copies])
    FROM incoming_books
    UNION ALL
    SELECT 'incoming_loans', line_id, unnest(['book_id', 'reader_id', 'loan_date', 'status']),
        unnest([book_id::TEXT, reader_id::TEXT, nullif(loan_date, ''), status])
    FROM incoming_loans
    UNION ALL
    SELECT 'incoming_fines', line_id, unnest(['loan_id', 'amount', 'issued_date', 'paid']),
        unnest([loan_id::TEXT, nullif(amount, ''), issued_date, paid])
    FROM incoming_fines
) AS required (table_name, row_key, column_name, sent)
WHERE sent IS NULL
