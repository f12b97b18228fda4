SELECT loan_id, 'loan_period' AS rule FROM loans WHERE due_date <> loan_date + 14
UNION ALL SELECT loan_id, 'return_before_loan' FROM loans WHERE return_date < loan_date
UNION ALL SELECT loan_id, 'future_return' FROM loans WHERE return_date > DATE '2025-12-31'
UNION ALL SELECT loan_id, 'wrong_status' FROM (${refresh_loan_status})
UNION ALL SELECT loan_id, 'before_registration' FROM loans JOIN readers USING (reader_id)
WHERE loan_date < registration_date
UNION ALL
SELECT loan_id, 'double_entry' FROM loans
QUALIFY loan_id > min(loan_id) OVER (PARTITION BY book_id, reader_id, loan_date, due_date, return_date, status)
