SELECT date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (kind = 'checkout' AND NOT late) AS checkouts,
    count(*) FILTER (kind = 'return' AND NOT late) AS returns,
    count(*) FILTER (kind = 'payment' AND NOT late) AS payments,
    count(*) FILTER (late) AS late_events
FROM (SELECT DISTINCT *, received_at > event_time + INTERVAL 24 HOUR AS late FROM desk_events)
WHERE event_time IS NOT NULL AND kind IN ('checkout', 'return', 'payment')
GROUP BY ALL
