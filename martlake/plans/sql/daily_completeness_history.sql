WITH d AS (
  SELECT CAST(ingestion_timestamp AS DATE) AS run_date, count(*) AS row_count,
         (count(account_id) + count(connector_id) + count(ingestion_timestamp) + count(report_date) + count(store_key)
          + count(product_key) + count(upc) + count(begin_date) + count(end_date) + count(sales_amount)
          + count(sales_quantity)) / (11.0 * count(*)) AS score
  FROM retail_store_sales GROUP BY 1
), w AS (
  SELECT *, row_number() OVER (ORDER BY run_date) AS run_number,
         avg(score) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean,
         stddev_pop(score) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_std
  FROM d
)
SELECT run_date, CAST(run_number AS INTEGER) AS run_number, row_count, score, prior_mean, prior_std,
       coalesce(run_number >= 10 AND abs(score - prior_mean) > 2 * prior_std, false) AS is_anomaly
FROM w
