SELECT trunc(avg(days_held))::INTEGER AS avg_days_held
FROM (${returned_loans})
