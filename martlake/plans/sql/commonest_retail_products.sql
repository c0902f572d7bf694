WITH counts AS (
  SELECT NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         count(*) AS count
  FROM retail_store_sales GROUP BY 1
), ranked AS (
  SELECT product_key, count, row_number() OVER (ORDER BY count DESC, product_key ASC NULLS LAST) AS rank
  FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, product_key, count,
       count / (SELECT count(*) FROM retail_store_sales)::DOUBLE AS share
FROM ranked WHERE rank <= 20
