SELECT reader_id, sum(amount) AS unpaid
FROM fines JOIN loans USING (loan_id)
WHERE NOT paid
GROUP BY ALL
