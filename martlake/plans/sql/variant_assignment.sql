WITH users AS (
  SELECT experiment_id, user_id, list_distinct(list(variant)) AS logged, bool_or(variant IS NULL) AS has_null
  FROM experiment_events WHERE event_type = 'exposure' GROUP BY experiment_id, user_id
), r AS (
  SELECT *, (('0x' || md5(user_id))::UHUGEINT % 10000)::DOUBLE / 10000 AS ratio FROM users
), a AS (
  SELECT *, CASE experiment_id
      WHEN 'exp_checkout_banner' THEN CASE WHEN ratio <= 0.5 THEN 'control' ELSE 'treatment' END
      WHEN 'exp_reco_ranker' THEN CASE WHEN ratio <= 0.7 THEN 'control' ELSE 'treatment' END
      WHEN 'exp_free_delivery' THEN CASE WHEN ratio <= 0.34 THEN 'control' WHEN ratio <= 0.34 + 0.33 THEN 'variant_a'
                                         ELSE 'variant_b' END END AS assigned_variant
  FROM r
)
SELECT experiment_id, user_id, ratio, assigned_variant,
       coalesce(len(logged) = 1 AND logged[1] = assigned_variant AND NOT has_null, false) AS logged_consistent
FROM a
