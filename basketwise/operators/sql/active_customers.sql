-- Registered shoppers with at least one valid purchase.
WITH v AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
  FROM purchases
  WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
)
SELECT customer_id, age FROM shoppers WHERE customer_id IN (SELECT customer_id FROM v)
