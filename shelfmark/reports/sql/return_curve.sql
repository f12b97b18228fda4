WITH watched AS (
    SELECT genre_name, coalesce(return_date <= DATE '2025-12-31', false) AS came_back,
        greatest(if(came_back, return_date, DATE '2025-12-31') - loan_date, 0)::INTEGER AS days
    FROM (${loans_with_genre})
    WHERE loan_date <= DATE '2025-12-31' AND (status <> 'returned' OR return_date IS NOT NULL)
), steps AS (
    SELECT genre_name, days AS days_held,
        (SELECT count(*) FROM watched WHERE genre_name = back.genre_name AND days >= back.days) AS loans_out,
        count(*) AS returns
    FROM watched back
    WHERE came_back
    GROUP BY genre_name, days
)
SELECT *, product(1 - returns / loans_out) OVER (PARTITION BY genre_name ORDER BY days_held) AS still_out_share
FROM steps
