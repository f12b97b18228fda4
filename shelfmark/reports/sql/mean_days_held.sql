SELECT round_even(10 * sum(days_held) / count(days_held), 0) / 10 AS avg_days_held
FROM (${returned_loans})
