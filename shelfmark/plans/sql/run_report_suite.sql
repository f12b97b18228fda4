SELECT report, row_count, coalesce(total, 0) AS total
FROM (
    SELECT 'top_books', count(*), sum(times_loaned)::DECIMAL(38, 6) FROM (${top_books})
    UNION ALL
    SELECT 'genre_popularity', count(*), sum(total_loans)::DECIMAL(38, 6) FROM (${genre_popularity})
    UNION ALL
    SELECT 'top_readers', count(*), sum(total_loans)::DECIMAL(38, 6) FROM (${top_readers})
    UNION ALL
    SELECT 'reliable_readers', count(*), sum(total_loans)::DECIMAL(38, 6) FROM (${reliable_readers})
    UNION ALL
    SELECT 'overdue_rate', count(*), sum(overdue_pct)::DECIMAL(38, 6) FROM (${overdue_rate})
    UNION ALL
    SELECT 'avg_days_held', count(*), sum(avg_days_held)::DECIMAL(38, 6) FROM (${avg_days_held})
    UNION ALL
    SELECT 'monthly_loans', count(*), sum(loans_count)::DECIMAL(38, 6) FROM (${monthly_loans})
    UNION ALL
    SELECT 'never_loaned_books', count(*), sum(publish_year)::DECIMAL(38, 6) FROM (${never_loaned_books})
    UNION ALL
    SELECT 'unpaid_fines', count(*), sum(unpaid_fines)::DECIMAL(38, 6) FROM (${unpaid_fines})
    UNION ALL
    SELECT 'publisher_book_counts', count(*), sum(books_count)::DECIMAL(38, 6) FROM (${publisher_book_counts})
    UNION ALL
    SELECT 'monthly_reader_rank', count(*), sum(rank_in_month)::DECIMAL(38, 6) FROM (${monthly_reader_rank})
    UNION ALL
    SELECT 'monthly_running_total', count(*), sum(running_total)::DECIMAL(38, 6) FROM (${monthly_running_total})
    UNION ALL
    SELECT 'reader_tenure_segments', count(*), sum(readers_count)::DECIMAL(38, 6) FROM (${reader_tenure_segments})
    UNION ALL
    SELECT 'avg_fine_by_genre', count(*), sum(avg_fine_amount)::DECIMAL(38, 6) FROM (${avg_fine_by_genre})
) AS controls (report, row_count, total)
