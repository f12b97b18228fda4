WITH members AS (
    SELECT reader_id, registration_date, strftime(registration_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM readers
)
SELECT cohort_month, date_diff('month', registration_date, loan_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT reader_id) AS active_readers, count(*) AS loans_count,
    100 * count(DISTINCT reader_id) / cohort_size AS active_pct
FROM members JOIN loans USING (reader_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
