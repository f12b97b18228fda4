SELECT title, publish_year
FROM books
WHERE book_id NOT IN (SELECT book_id FROM loans)
