SELECT customer_id, repeat('*', length(ssn)) AS ssn, repeat('*', length(credit_card)) AS credit_card,
       CASE WHEN annual_income IS NOT NULL THEN 0.0 END AS annual_income
FROM customer_profiles
