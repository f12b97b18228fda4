SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(*) AS loans_count
FROM loans
GROUP BY ALL
