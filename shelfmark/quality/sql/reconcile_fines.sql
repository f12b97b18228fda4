SELECT loan_id,
    if(status = 'returned' AND return_date > due_date, 10 * (return_date - due_date), 0)::DECIMAL(18, 2)
        AS expected_amount,
    coalesce(accrued, 0)::DECIMAL(18, 2) AS charged_amount, coalesce(charges, 0) AS fines_count,
    (charged_amount - expected_amount)::DECIMAL(18, 2) AS difference,
    CASE WHEN fines_count = 0 THEN 'missing' WHEN expected_amount = 0 THEN 'not_due' WHEN difference < 0 THEN 'under'
        ELSE 'over' END AS finding
FROM loans LEFT JOIN (${fines_per_loan}) USING (loan_id)
WHERE difference <> 0
