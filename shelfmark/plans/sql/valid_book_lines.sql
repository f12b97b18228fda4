SELECT line_id, book_id, title, author_id, genre_id, publisher_id, try_cast(publish_year AS INTEGER) AS supplied_year,
    nullif(isbn, '') AS isbn, try_cast(total_copies AS INTEGER) AS supplied_copies
FROM incoming_books
WHERE length(title) BETWEEN 1 AND 200 AND coalesce(length(isbn), 0) <= 20
    AND author_id IN (SELECT author_id FROM authors) AND genre_id IN (SELECT genre_id FROM genres)
    AND publisher_id IN (SELECT publisher_id FROM publishers)
    AND (coalesce(publish_year, '') = '' OR (regexp_full_match(publish_year, '-?[0-9]+') AND supplied_year IS NOT NULL))
    AND (total_copies = '' OR (regexp_full_match(total_copies, '-?[0-9]+') AND supplied_copies IS NOT NULL))
