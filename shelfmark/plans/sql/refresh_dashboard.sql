WITH wide AS (${loans_full}),
filters AS (SELECT genre_name AS genre_filter FROM genres UNION SELECT '*'),
shown AS (SELECT * FROM filters JOIN wide ON genre_filter IN ('*', genre_name)),
owed AS (SELECT genre_name, amount FROM fines LEFT JOIN wide USING (loan_id) WHERE NOT paid),
cells (genre_filter, panel, label, value) AS (
    SELECT genre_filter, 'top_books', title, count(*) FROM shown GROUP BY ALL
    UNION ALL SELECT genre_filter, 'top_readers', reader_name, count(*) FROM shown GROUP BY ALL
    UNION ALL SELECT genre_filter, 'genre_popularity', genre_name, count(*) FROM shown GROUP BY ALL
    UNION ALL SELECT genre_filter, 'monthly_loans', strftime(loan_date, '%Y-%m'), count(*) FROM shown GROUP BY ALL
    UNION ALL
    SELECT genre_filter, 'kpi', 'total_loans', count(loan_id)
    FROM filters LEFT JOIN shown USING (genre_filter)
    GROUP BY ALL
    UNION ALL
    SELECT genre_filter, 'kpi', 'unpaid_amount', coalesce(sum(amount), 0)
    FROM filters LEFT JOIN owed ON genre_filter IN ('*', genre_name)
    GROUP BY ALL
)
SELECT genre_filter, panel, label, value::DECIMAL(20, 2) AS value
FROM cells
WHERE label IS NOT NULL
QUALIFY panel NOT IN ('top_books', 'top_readers')
    OR row_number() OVER (PARTITION BY genre_filter, panel ORDER BY cells.value DESC, label) <= 10
