SELECT table_name, 'length' AS rule, column_name, row_key
FROM (
    SELECT 'incoming_readers', line_id, unnest(['first_name', 'last_name', 'email', 'phone']),
        unnest([first_name, last_name, email, phone]), unnest([50, 50, 100, 20])
    FROM incoming_readers
    UNION ALL
    SELECT 'incoming_books', line_id, unnest(['title', 'isbn']), unnest([title, isbn]), unnest([200, 20])
    FROM incoming_books
    UNION ALL SELECT 'incoming_loans', line_id, 'status', status, 20 FROM incoming_loans
) AS texts (table_name, row_key, column_name, sent, longest)
WHERE length(sent) > longest
UNION ALL
SELECT 'incoming_fines', 'range', 'amount', line_id
FROM incoming_fines
WHERE regexp_full_match(amount, '-?0*([1-9][0-9]{6,}(\.[0-9]+)?|999999\.99[5-9][0-9]*)')
