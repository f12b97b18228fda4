SELECT count(*) FILTER (is_overdue) AS overdue_count, count(*) AS returned_total,
    ((20000 * overdue_count + returned_total) // nullif(2 * returned_total, 0) * 0.01)::DECIMAL(5, 2) AS overdue_pct
FROM (${returned_loans})
