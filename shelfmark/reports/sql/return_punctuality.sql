SELECT is_overdue, if(is_overdue, 'Просрочено', 'Вовремя') AS label, loans_count,
    round_even(1000 * loans_count / total, 0) / 10 AS share_pct
FROM (
    SELECT is_overdue, count(*) AS loans_count, sum(count(*)) OVER () AS total
    FROM (${returned_loans})
    GROUP BY is_overdue
)
