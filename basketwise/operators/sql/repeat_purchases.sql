-- Rows per customer, article and day, largest repeats first.
WITH v AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
  FROM purchases
  WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
)
SELECT customer_id, article_id, t_dat, n_rows, n_priced,
       row_number() OVER (ORDER BY n_priced DESC, n_rows DESC, customer_id, article_id, t_dat) AS position
FROM (SELECT customer_id, article_id, t_dat, COUNT(*) AS n_rows, COUNT(price) AS n_priced FROM v GROUP BY 1, 2, 3)
