SELECT
    CASE WHEN days < 180 THEN 'до 6 мес' WHEN days < 365 THEN '6-12 мес' WHEN days < 730 THEN '1-2 года'
        ELSE 'более 2 лет' END AS registration_segment,
    count(*) AS readers_count
FROM (SELECT DATE '2025-12-31' - registration_date AS days FROM readers)
GROUP BY ALL
