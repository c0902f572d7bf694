WITH versions AS (SELECT DISTINCT model_name, model_version FROM model_scores WHERE label IS NOT NULL),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS c(label, prediction))
SELECT v.model_name, v.model_version, c.label, c.prediction,
       (SELECT count(*) FROM model_scores s
        WHERE s.model_name = v.model_name AND s.model_version = v.model_version
          AND s.label = c.label AND s.prediction = c.prediction) AS count
FROM versions v CROSS JOIN cells c
