SELECT line_id,
    (SELECT coalesce(max(loan_id), 0) FROM loans)
        + row_number() OVER (ORDER BY loan_date NULLS LAST, line_id) AS loan_id
FROM incoming_loans
