SELECT *, coalesce(return_date > due_date, false) AS is_overdue, (return_date - loan_date)::INTEGER AS days_held
FROM loans
WHERE status = 'returned'
