SELECT * FROM (
    SELECT 'loans', 'allowed_value', 'status', loan_id FROM loans
    WHERE status NOT IN ('active', 'returned', 'overdue')
    UNION ALL
    SELECT 'incoming_loans', 'allowed_value', 'status', line_id FROM incoming_loans
    WHERE status NOT IN ('', 'active', 'returned', 'overdue')
) AS findings (table_name, rule, column_name, row_key)
