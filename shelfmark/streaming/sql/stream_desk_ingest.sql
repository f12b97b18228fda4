SELECT DISTINCT *, event_time::DATE AS event_date, received_at > event_time + INTERVAL 24 HOUR AS is_late
FROM desk_events
WHERE event_time IS NOT NULL AND CASE kind
    WHEN 'checkout' THEN loan_id IS NOT NULL AND book_id IS NOT NULL AND reader_id IS NOT NULL
    WHEN 'return' THEN loan_id IS NOT NULL
    WHEN 'payment' THEN fine_id IS NOT NULL
END
