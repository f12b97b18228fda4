WITH charged AS (
    SELECT loan_id, sum(amount) AS accrued, sum(if(paid, 0, amount)) AS unpaid
    FROM (${merge_fine_payments})
    GROUP BY ALL
), closed AS (
    SELECT *, if(return_date - due_date BETWEEN 1 AND 99999, 10 * (return_date - due_date), 0) AS new_fine
    FROM (${merge_desk_loans}) LEFT JOIN charged USING (loan_id)
)
SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(*) AS loans_count,
    count(*) FILTER (status = 'active') AS active_loans, count(*) FILTER (status = 'overdue') AS overdue_loans,
    count(*) FILTER (status = 'returned') AS returned_loans, count(*) FILTER (return_date > due_date) AS late_returns,
    sum(coalesce(accrued, new_fine))::DECIMAL(18, 2) AS accrued_amount,
    sum(coalesce(unpaid, new_fine))::DECIMAL(18, 2) AS unpaid_amount
FROM closed
GROUP BY ALL
