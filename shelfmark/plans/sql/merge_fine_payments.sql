SELECT fine_id, loan_id, amount, issued_date, fines.paid OR first_payment IS NOT NULL AS paid,
    CASE WHEN NOT fines.paid THEN first_payment END AS paid_at
FROM fines LEFT JOIN (
    SELECT fine_id, min(event_time) AS first_payment FROM desk_events WHERE kind = 'payment' GROUP BY ALL
) USING (fine_id)
