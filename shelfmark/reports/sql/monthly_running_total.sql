WITH months AS (${monthly_loans})
SELECT this.loan_month, this.loans_count, sum(so_far.loans_count)::BIGINT AS running_total
FROM months this JOIN months so_far ON so_far.loan_month <= this.loan_month
GROUP BY ALL
