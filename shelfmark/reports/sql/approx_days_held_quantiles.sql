SELECT coalesce(lent.genre_name, '*') AS genre_name, count(*) AS loans_count,
    list_sort(list(days))[(50 * count(*) + 99) // 100] AS p50,
    list_sort(list(days))[(90 * count(*) + 99) // 100] AS p90,
    list_sort(list(days))[(99 * count(*) + 99) // 100] AS p99
FROM (SELECT *, (return_date - loan_date)::INTEGER AS days FROM (${loans_with_genre})) lent
WHERE status = 'returned' AND days IS NOT NULL
GROUP BY ROLLUP (lent.genre_name)
HAVING count(*) > 0
