WITH new_loans AS (${load_loans_and_fines}),
written_fines AS (
    SELECT line_id
    FROM (${conform_types}) typed JOIN incoming_fines sent USING (line_id, loan_id)
    WHERE NOT malformed AND typed.amount IS NOT NULL AND sent.issued_date IS NOT NULL AND sent.paid IS NOT NULL
        AND loan_id IN (SELECT loan_id FROM loans)
), counted (table_name, received, loaded, earned, largest, stored) AS (
    SELECT 'readers', (SELECT count(*) FROM incoming_readers line WHERE line.reader_id IS NULL),
        (SELECT count(*) FROM (${load_readers})), 0, max(reader_id), count(*)
    FROM readers
    UNION ALL
    SELECT 'books', (SELECT count(*) FROM incoming_books line WHERE line.book_id IS NULL),
        (SELECT count(*) FROM (${load_books})), 0, max(book_id), count(*)
    FROM books
    UNION ALL
    SELECT 'loans', (SELECT count(*) FROM incoming_loans), (SELECT count(*) FROM new_loans), 0, max(loan_id), count(*)
    FROM loans
    UNION ALL
    SELECT 'fines', (SELECT count(*) FROM incoming_fines), (SELECT count(*) FROM written_fines),
        (SELECT count(new_loans.fine_id) FROM new_loans), max(fine_id), count(*)
    FROM fines
)
SELECT table_name, received, received - loaded AS rejected, loaded + earned AS appended,
    if(appended = 0, largest, coalesce(largest, 0) + appended) AS last_id, stored + appended AS total_rows
FROM counted
