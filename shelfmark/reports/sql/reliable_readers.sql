SELECT reader_id, first_name || ' ' || last_name AS reader_name, count(*) AS total_loans
FROM (${returned_loans}) JOIN readers USING (reader_id)
GROUP BY ALL
HAVING NOT bool_or(is_overdue)
