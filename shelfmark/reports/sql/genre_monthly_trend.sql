WITH months AS (
    SELECT strftime(unnest(generate_series(
        date_trunc('month', min(loan_date)), date_trunc('month', max(loan_date)), INTERVAL 1 MONTH
    )), '%Y-%m') AS loan_month
    FROM loans
), grid AS (
    SELECT DISTINCT genre_name, unnest((SELECT list(loan_month) FROM months)) AS loan_month FROM genres
), cells AS (
    SELECT genre_name, loan_month, count(loan_id) AS loans_count
    FROM grid LEFT JOIN (${loans_with_genre}) USING (genre_name, loan_month)
    GROUP BY ALL
)
SELECT *,
    loans_count - lag(loans_count) OVER history AS month_change,
    100 * (loans_count - lag(loans_count, 12) OVER history)
        / nullif(lag(loans_count, 12) OVER history, 0) AS year_change_pct,
    100 * loans_count / nullif(sum(loans_count) OVER (PARTITION BY loan_month), 0) AS share_pct
FROM cells
WINDOW history AS (PARTITION BY genre_name ORDER BY loan_month)
