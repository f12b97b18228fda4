SELECT any_value(first_name || ' ' || last_name) AS reader_name, strftime(loan_date, '%Y-%m') AS loan_month,
    count(*) AS loans_in_month, rank() OVER (PARTITION BY loan_month ORDER BY count(*) DESC) AS rank_in_month
FROM loans JOIN readers USING (reader_id)
GROUP BY reader_id, loan_month
