SELECT loan_id, count(*) AS charges, sum(amount) AS accrued, sum(amount) FILTER (NOT paid) AS unpaid
FROM fines
GROUP BY ALL
