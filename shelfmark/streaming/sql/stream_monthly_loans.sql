SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(*) AS loans_count,
    count(*) FILTER (status = 'returned') AS returned_total,
    count(*) FILTER (status = 'returned' AND return_date > due_date) AS overdue_count,
    (sum(count(*)) OVER (ORDER BY loan_month))::BIGINT AS running_total
FROM loans
GROUP BY loan_month
