SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) AS accrued_amount,
    coalesce(sum(amount) FILTER (NOT paid), 0)::DECIMAL(18, 2) AS unpaid_amount
FROM fines
