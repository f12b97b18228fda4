WITH favourite AS (
    SELECT reader_id, genre_name AS top_genre
    FROM (${loans_with_genre})
    GROUP BY reader_id, genre_id, genre_name
    QUALIFY row_number() OVER (PARTITION BY reader_id ORDER BY count(*) DESC, genre_id) = 1
)
SELECT reader_id, first_name || ' ' || last_name AS reader_name, count(loan_id) AS total_loans,
    count(DISTINCT book_id) AS distinct_books, count(loan_id) - count(return_date) AS open_loans,
    count(*) FILTER (status = 'returned' AND return_date > due_date) AS late_returns,
    max(loan_date) AS last_loan_date, top_genre, coalesce(unpaid, 0)::DECIMAL(18, 2) AS unpaid_amount
FROM readers
    LEFT JOIN loans USING (reader_id)
    LEFT JOIN favourite USING (reader_id)
    LEFT JOIN (${unpaid_per_reader}) USING (reader_id)
GROUP BY ALL
