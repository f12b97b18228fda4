WITH spans AS (
    SELECT loan_date, due_date, CASE WHEN return_date < loan_date THEN loan_date ELSE return_date END AS end_date,
        count(*) AS n
    FROM loans
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(loan_date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day FROM loans
)
SELECT day,
    sum(if(loan_date = day, n, 0))::BIGINT AS loaned,
    sum(if(end_date = day, n, 0))::BIGINT AS returned,
    sum(if(end_date IS NULL OR end_date > day, n, 0))::BIGINT AS open_loans,
    sum(if((end_date IS NULL OR end_date > day) AND due_date < day, n, 0))::BIGINT AS overdue_loans
FROM days JOIN spans ON loan_date <= day
GROUP BY day
