SELECT publisher_name, count(*) AS books_count
FROM books JOIN publishers USING (publisher_id)
GROUP BY ALL
