SELECT round_even(10000 * count(*) FILTER (is_overdue) / nullif(count(*), 0), 0) / 100 AS overdue_pct
FROM (${returned_loans})
