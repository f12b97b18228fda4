SELECT (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY line_id) AS loan_id,
    book_id, reader_id, loan_date, due_date, return_date, status, line_id,
    CASE WHEN return_date > due_date THEN (SELECT coalesce(max(fine_id), 0) FROM fines)
        + row_number() OVER (PARTITION BY return_date > due_date ORDER BY line_id) END AS fine_id,
    CASE WHEN return_date > due_date THEN (10 * (return_date - due_date))::DECIMAL(8, 2) END AS amount
FROM (${valid_loan_slips})
