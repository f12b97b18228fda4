WITH events AS (
    SELECT DISTINCT event_id, kind, reader_id, event_time FROM desk_events
    WHERE kind IN ('checkout', 'return', 'payment') AND reader_id IS NOT NULL AND event_time IS NOT NULL
), paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY reader_id ORDER BY event_time) AS pause FROM events
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY reader_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT reader_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) FILTER (kind = 'checkout') AS checkouts, count(*) FILTER (kind = 'return') AS returns,
    count(*) FILTER (kind = 'payment') AS payments
FROM numbered GROUP BY reader_id, visit
