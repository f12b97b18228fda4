SELECT first_name || ' ' || last_name AS reader_name, sum(unpaid)::DECIMAL(18, 2) AS unpaid_fines
FROM (${unpaid_per_reader}) JOIN readers USING (reader_id)
GROUP BY first_name, last_name
