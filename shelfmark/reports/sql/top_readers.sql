SELECT reader_id, first_name || ' ' || last_name AS reader_name, count(*) AS total_loans
FROM loans JOIN readers USING (reader_id)
GROUP BY ALL
ORDER BY 3 DESC, 1
LIMIT 10
