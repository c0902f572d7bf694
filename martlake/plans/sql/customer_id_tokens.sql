SELECT s.score_id, 'TOKEN_' || substr(sha256(CAST(s.customer_id AS VARCHAR)), 1, 8) AS customer_token,
       EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = s.customer_id) AS matched
FROM model_scores s
