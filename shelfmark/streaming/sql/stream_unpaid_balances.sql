SELECT reader_id, count(*) AS open_fines, sum(amount)::DECIMAL(18, 2) AS unpaid_amount,
    min(issued_date) AS oldest_issued_date
FROM (${merge_fine_payments}) JOIN loans USING (loan_id)
WHERE NOT paid
GROUP BY ALL
