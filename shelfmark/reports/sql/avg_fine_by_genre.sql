SELECT genre_name, ((sum(amount) * 1000000)::HUGEINT // count(*) * 0.000001)::DECIMAL(18, 6) AS avg_fine_amount,
    count(*) AS fines_count
FROM fines JOIN (${loans_with_genre}) USING (loan_id)
GROUP BY ALL
