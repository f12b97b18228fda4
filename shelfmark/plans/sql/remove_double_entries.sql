WITH keepers AS (
    SELECT loan_id, min(loan_id) OVER (PARTITION BY book_id, reader_id, loan_date, due_date, return_date, status) AS kept
    FROM loans
), merged_fines AS (
    SELECT kept AS loan_id, amount, bool_or(paid) AS paid, count(*) - 1 AS removed
    FROM fines JOIN keepers USING (loan_id) GROUP BY kept, amount, issued_date
)
SELECT loan_id, removed_loans, coalesce(sum(removed), 0)::BIGINT AS removed_fines, count(removed) AS fines_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS accrued_amount,
    coalesce(sum(amount) FILTER (NOT paid), 0)::DECIMAL(18, 2) AS unpaid_amount
FROM (SELECT kept AS loan_id, count(*) - 1 AS removed_loans FROM keepers GROUP BY kept)
LEFT JOIN merged_fines USING (loan_id)
GROUP BY loan_id, removed_loans
