WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, experiment_id, event_type, user_id, variant, event_time, received_at,
         prediction, outcome
  FROM experiment_events
), e AS (SELECT * FROM ev WHERE event_type = 'exposure'),
o AS (SELECT * FROM ev WHERE event_type = 'outcome'),
cand AS (
  SELECT e.event_id, e.received_at AS er, o.event_id AS oid, o.received_at AS orr, o.outcome
  FROM e JOIN o ON o.experiment_id = e.experiment_id AND o.user_id = e.user_id
              AND abs(epoch_us(o.event_time) - epoch_us(e.event_time)) < 60000000
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY oid ORDER BY er, event_id) AS rn FROM cand) WHERE rn = 1
), lasts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY orr DESC, oid DESC) AS rn2 FROM firsts)
  WHERE rn2 = 1
)
SELECT e.event_id, e.experiment_id, e.user_id, e.variant, e.event_time, e.prediction, l.outcome,
       l.oid AS outcome_event_id
FROM e LEFT JOIN lasts l ON l.event_id = e.event_id
