SELECT book_id, next_book_id, count(*) AS times
FROM (
    SELECT book_id, lead(book_id) OVER (PARTITION BY reader_id ORDER BY loan_date, loan_id) AS next_book_id FROM loans
)
WHERE book_id <> next_book_id
GROUP BY ALL
