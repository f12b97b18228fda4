SELECT table_name, line_id, column_name, if(sent = '', fallback, sent) AS value, coalesce(sent = '', false) AS defaulted
FROM (
    SELECT 'incoming_books', line_id, 'total_copies', total_copies, '1' FROM incoming_books
    UNION ALL
    SELECT 'incoming_readers', line_id, 'registration_date', registration_date, '2025-12-31' FROM incoming_readers
    UNION ALL SELECT 'incoming_loans', line_id, 'status', status, 'active' FROM incoming_loans
    UNION ALL SELECT 'incoming_fines', line_id, 'issued_date', issued_date, '2025-12-31' FROM incoming_fines
    UNION ALL SELECT 'incoming_fines', line_id, 'paid', paid, '0' FROM incoming_fines
) AS fields (table_name, line_id, column_name, sent, fallback)
