WITH last_lines AS (
    SELECT line.book_id, line.title, line.author_id, line.genre_id, line.publisher_id, supplied_year AS publish_year,
        line.isbn, coalesce(supplied_copies, books.total_copies, 1) AS total_copies
    FROM (${valid_book_lines}) line LEFT JOIN books USING (book_id)
    WHERE line.book_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY line.book_id)
), changed AS (
    FROM last_lines EXCEPT FROM books
)
SELECT *, if(book_id IN (SELECT book_id FROM books), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM books ANTI JOIN changed USING (book_id)
