WITH loan_days AS (
    SELECT book_id, unnest(range(loan_date, least(return_date, DATE '2026-01-01'), INTERVAL 1 DAY))::DATE AS day
    FROM loans
), levels AS (
    SELECT book_id, day, count(*) AS copies_out FROM loan_days GROUP BY ALL
)
SELECT book_id, total_copies, count(*) AS exhausted_days, max(copies_out) AS peak_out,
    first(day ORDER BY copies_out DESC, day) AS peak_date, max(copies_out) - total_copies AS extra_copies
FROM levels JOIN books USING (book_id)
WHERE copies_out >= total_copies
GROUP BY book_id, total_copies
