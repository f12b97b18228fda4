SELECT loan_id, due_date, returned_on AS issued_date, (returned_on - due_date)::INTEGER AS days_late,
    (10 * days_late)::DECIMAL(18, 2) AS amount
FROM (
    SELECT loan_id, due_date FROM loans WHERE return_date IS NULL
    UNION ALL SELECT loan_id, due_date FROM (${first_checkouts_of_new_loans})
) JOIN (${first_returns}) USING (loan_id)
WHERE returned_on > due_date
