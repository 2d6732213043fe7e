-- Catalog articles that no valid purchase refers to.
WITH v AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
  FROM purchases
  WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
)
SELECT article_id, detail_desc FROM articles WHERE article_id NOT IN (SELECT article_id FROM v)
