SELECT (SELECT count(*) FROM loans) AS total_loans, unpaid_amount
FROM (${fine_totals})
