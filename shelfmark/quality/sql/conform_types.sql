WITH converted AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(amount AS DECIMAL(8, 2)) END AS money,
        CASE WHEN regexp_full_match(issued_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND issued_date >= '0001'
            THEN try_cast(issued_date AS DATE) END AS issued,
        CASE WHEN lower(paid) IN ('1', 'true') THEN true WHEN lower(paid) IN ('0', 'false') THEN false END AS flag
    FROM incoming_fines
)
SELECT line_id, loan_id, money AS amount, issued AS issued_date, flag AS paid,
    coalesce(
        (sent.amount <> '' AND money IS NULL) OR (sent.issued_date <> '' AND issued IS NULL)
            OR (sent.paid <> '' AND flag IS NULL),
        false
    ) AS malformed
FROM converted sent
