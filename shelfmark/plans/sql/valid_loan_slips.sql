SELECT book_id, reader_id, dated.*
FROM (${derive_loan_dates}) dated JOIN incoming_loans sent USING (line_id)
WHERE sent.status IN ('', 'active', 'returned', 'overdue')
    AND book_id IN (SELECT book_id FROM books) AND reader_id IN (SELECT reader_id FROM readers)
