SELECT coalesce(lent.genre_name, '*') AS genre_name, coalesce(lent.loan_month, '*') AS loan_month,
    count(*) AS loans_count, count(DISTINCT reader_id) AS active_readers,
    count(*) FILTER (status = 'returned') AS returned_total,
    count(*) FILTER (status = 'returned' AND return_date > due_date) AS overdue_count,
    coalesce(sum(accrued), 0)::DECIMAL(18, 2) AS accrued_amount,
    coalesce(sum(unpaid), 0)::DECIMAL(18, 2) AS unpaid_amount
FROM (${loans_with_genre}) lent LEFT JOIN (${fines_per_loan}) USING (loan_id)
GROUP BY CUBE (lent.genre_name, lent.loan_month)
HAVING count(*) > 0
