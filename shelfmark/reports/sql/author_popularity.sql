WITH lent AS (SELECT * FROM books LEFT JOIN loans USING (book_id)),
best AS (
    SELECT author_id, title AS top_title
    FROM lent
    WHERE loan_id IS NOT NULL
    GROUP BY author_id, title
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, title) = 1
)
SELECT author_id, first_name || ' ' || last_name AS author_name, count(DISTINCT book_id) AS books_count,
    count(loan_id) AS total_loans, count(DISTINCT reader_id) AS distinct_readers, top_title
FROM authors LEFT JOIN lent USING (author_id) LEFT JOIN best USING (author_id)
GROUP BY ALL
