SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(line_id) AS added, count(*) AS loans_count,
    (sum(count(*)) OVER (ORDER BY loan_month))::BIGINT AS running_total
FROM (SELECT loan_date, line_id FROM (${valid_loan_slips}) UNION ALL SELECT loan_date, NULL FROM loans)
GROUP BY loan_month
