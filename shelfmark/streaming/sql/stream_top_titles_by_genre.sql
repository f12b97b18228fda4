SELECT genre_name, title, count(*) AS times_loaned,
    (row_number() OVER (PARTITION BY genre_name ORDER BY count(*) DESC, title))::INTEGER AS position,
    (sum(count(*)) OVER (PARTITION BY genre_name))::BIGINT AS genre_loans
FROM (${loans_with_genre})
GROUP BY genre_name, title
QUALIFY position <= 10
