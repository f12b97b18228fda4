WITH all_loans AS (
    SELECT loan_id, book_id, reader_id, loan_date, due_date, return_date AS stored_return FROM loans
    UNION ALL
    SELECT loan_id, book_id, reader_id, event_time::DATE, event_time::DATE + 14, NULL
    FROM desk_events ANTI JOIN loans USING (loan_id)
    WHERE kind = 'checkout' AND loan_id IS NOT NULL AND event_time IS NOT NULL
        AND book_id IN (SELECT book_id FROM books) AND reader_id IN (SELECT reader_id FROM readers)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time, event_id) = 1
)
SELECT loan_id, book_id, reader_id, loan_date, due_date,
    coalesce(stored_return, if(returned_on < loan_date, loan_date, returned_on)) AS return_date,
    CASE WHEN return_date IS NOT NULL THEN 'returned'
        WHEN due_date < DATE '2026-03-31' THEN 'overdue' ELSE 'active' END AS status
FROM all_loans LEFT JOIN (${first_returns}) USING (loan_id)
