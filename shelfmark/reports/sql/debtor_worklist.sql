WITH owed AS (
    SELECT reader_id, sum(amount) AS total, sum(amount) FILTER (age <= 30) AS recent,
        sum(amount) FILTER (age BETWEEN 31 AND 90) AS older, sum(amount) FILTER (age > 90) AS oldest
    FROM (SELECT *, DATE '2025-12-31' - issued_date AS age FROM fines WHERE NOT paid) JOIN loans USING (loan_id)
    GROUP BY ALL
), still_out AS (
    SELECT reader_id, count(*) AS books_out, sum(DATE '2025-12-31' - due_date) AS days
    FROM loans
    WHERE return_date IS NULL AND due_date < DATE '2025-12-31'
    GROUP BY ALL
)
SELECT reader_id, first_name || ' ' || last_name AS reader_name,
    coalesce(total, 0)::DECIMAL(18, 2) AS unpaid_amount, coalesce(recent, 0)::DECIMAL(18, 2) AS unpaid_0_30,
    coalesce(older, 0)::DECIMAL(18, 2) AS unpaid_31_90, coalesce(oldest, 0)::DECIMAL(18, 2) AS unpaid_over_90,
    coalesce(books_out, 0) AS overdue_loans, coalesce(10 * days, 0)::DECIMAL(18, 2) AS pending_amount,
    rank() OVER (ORDER BY unpaid_amount + pending_amount DESC) AS debt_rank
FROM readers LEFT JOIN owed USING (reader_id) LEFT JOIN still_out USING (reader_id)
WHERE total > 0 OR books_out > 0
