SELECT *, (DATE '2026-03-31' - due_date)::INTEGER AS days_overdue
FROM (
    SELECT loan_id, book_id, reader_id, due_date FROM loans WHERE return_date IS NULL
    UNION ALL FROM (${first_checkouts_of_new_loans})
) ANTI JOIN (${first_returns}) USING (loan_id)
WHERE due_date < DATE '2026-03-31'
