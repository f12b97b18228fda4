SELECT genre_name, count(*) AS total_loans
FROM (${loans_with_genre})
GROUP BY ALL
