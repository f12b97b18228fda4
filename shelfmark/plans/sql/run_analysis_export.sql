SELECT dataset, label, value::DECIMAL(20, 2) AS value
FROM (
    SELECT 'top_books', * FROM (${top_books})
    UNION ALL SELECT 'genre_popularity', * FROM (${genre_popularity})
    UNION ALL SELECT 'monthly_loans', * FROM (${monthly_loans})
    UNION ALL SELECT 'top_readers', * FROM (${top_readers_by_name})
    UNION ALL SELECT 'unpaid_fines', * FROM (${unpaid_amount_by_name})
    UNION ALL SELECT 'summary', 'overdue_pct', overdue_pct::DECIMAL(20, 2) FROM (${overdue_pct})
    UNION ALL SELECT 'summary', 'avg_days_held', avg_days_held::DECIMAL(20, 2) FROM (${mean_days_held})
) AS metrics (dataset, label, value)
