SELECT loans.*, title, genre_id, genre_name, strftime(loan_date, '%Y-%m') AS loan_month
FROM loans JOIN books USING (book_id) JOIN genres USING (genre_id)
