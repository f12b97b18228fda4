SELECT line_id, reader_id, first_name, last_name, nullif(email, '') AS email, nullif(phone, '') AS phone,
    try_cast(registration_date AS DATE) AS supplied_date
FROM incoming_readers
WHERE length(first_name) BETWEEN 1 AND 50 AND length(last_name) BETWEEN 1 AND 50
    AND coalesce(length(email), 0) <= 100 AND coalesce(length(phone), 0) <= 20
    AND (registration_date = '' OR (
        regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND supplied_date >= DATE '0001-01-01'
    ))
