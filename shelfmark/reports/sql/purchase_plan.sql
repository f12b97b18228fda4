WITH calendar AS (
    SELECT DATE '2025-12-31' - back::INTEGER AS day FROM range(365) AS days (back)
), daily AS (
    SELECT book_id, count(*) AS loans_out
    FROM loans JOIN calendar ON day >= loan_date AND day < coalesce(return_date, DATE '2026-01-01')
    GROUP BY book_id, day
), demanded AS (
    SELECT book_id, coalesce(list(loans_out ORDER BY loans_out DESC)[19], 1) AS needed FROM daily GROUP BY book_id
)
SELECT book_id, title, total_copies, coalesce(needed, least(total_copies, 1)) AS copies_needed,
    copies_needed - total_copies AS change
FROM books LEFT JOIN demanded USING (book_id)
WHERE change <> 0
