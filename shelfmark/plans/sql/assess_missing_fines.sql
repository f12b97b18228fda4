SELECT (SELECT coalesce(max(fine_id), 0) FROM fines) + row_number() OVER (ORDER BY loan_id) AS fine_id, loan_id,
    (10 * (return_date - due_date))::DECIMAL(8, 2) AS amount, return_date AS issued_date, false AS paid
FROM loans ANTI JOIN fines USING (loan_id)
WHERE status = 'returned' AND return_date - due_date BETWEEN 1 AND 99999
