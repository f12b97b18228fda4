SELECT book_id, genre_id, count(loan_id) AS total_loans, count(DISTINCT reader_id) AS distinct_readers,
    max(loan_date) AS last_loan_date,
    CASE WHEN total_copies > 0 THEN count(loan_id) / total_copies END AS loans_per_copy,
    rank() OVER (PARTITION BY genre_id ORDER BY count(loan_id) DESC) AS rank_in_genre
FROM books LEFT JOIN loans USING (book_id)
GROUP BY book_id, genre_id, total_copies
