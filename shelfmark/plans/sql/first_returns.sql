SELECT loan_id, min(event_time)::DATE AS returned_on
FROM desk_events
WHERE kind = 'return' AND loan_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
