SELECT (SELECT coalesce(max(reader_id), 0) FROM readers) + row_number() OVER (ORDER BY line_id) AS reader_id,
    line_id, first_name, last_name, email, phone, coalesce(supplied_date, DATE '2025-12-31') AS registration_date
FROM (${valid_reader_lines}) line
WHERE line.reader_id IS NULL
