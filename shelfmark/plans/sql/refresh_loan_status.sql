SELECT * FROM (
    SELECT loan_id, status,
        CASE WHEN return_date IS NOT NULL THEN 'returned'
            WHEN due_date < DATE '2025-12-31' THEN 'overdue' ELSE 'active' END
    FROM loans
) AS statuses (loan_id, old_status, status)
WHERE old_status <> status
