WITH slips AS (
    SELECT line_id, delay_days, try_cast(loan_date AS DATE) AS lent
    FROM incoming_loans
    WHERE regexp_full_match(loan_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND loan_date >= '0001' AND lent IS NOT NULL
)
SELECT line_id, lent AS loan_date, lent + 14 AS due_date,
    lent + if(delay_days < -14, 0, delay_days::INTEGER + 14) AS return_date,
    CASE WHEN delay_days IS NOT NULL THEN 'returned'
        WHEN due_date < DATE '2025-12-31' THEN 'overdue' ELSE 'active' END AS status
FROM slips
