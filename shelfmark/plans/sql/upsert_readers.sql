WITH last_lines AS (
    SELECT line.reader_id, line.first_name, line.last_name, line.email, line.phone,
        coalesce(supplied_date, readers.registration_date, DATE '2025-12-31') AS registration_date
    FROM (${valid_reader_lines}) line LEFT JOIN readers USING (reader_id)
    WHERE line.reader_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY line.reader_id)
), changed AS (
    FROM last_lines EXCEPT FROM readers
)
SELECT *, if(reader_id IN (SELECT reader_id FROM readers), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM readers ANTI JOIN changed USING (reader_id)
