SELECT fines.*, loans.* EXCLUDE (loan_id), readers.* EXCLUDE (reader_id), first_name || ' ' || last_name AS reader_name
FROM fines LEFT JOIN loans USING (loan_id) LEFT JOIN readers USING (reader_id)
