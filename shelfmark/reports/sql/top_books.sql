SELECT title, count(*) AS times_loaned
FROM loans JOIN books USING (book_id)
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 10
