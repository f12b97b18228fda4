SELECT (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY line_id) AS book_id,
    line_id, title, author_id, genre_id, publisher_id, supplied_year AS publish_year, isbn,
    coalesce(supplied_copies, 1) AS total_copies
FROM (${valid_book_lines}) line
WHERE line.book_id IS NULL
