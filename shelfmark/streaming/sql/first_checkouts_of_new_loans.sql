SELECT loan_id, book_id, reader_id, event_time::DATE + 14 AS due_date
FROM desk_events ANTI JOIN loans USING (loan_id)
WHERE kind = 'checkout' AND loan_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time, event_id) = 1
