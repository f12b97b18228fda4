SELECT loan_id, (10 * (return_date - due_date))::DECIMAL(8, 2) AS amount, return_date AS issued_date
FROM loans
WHERE status = 'returned' AND return_date - due_date BETWEEN 1 AND 99999
