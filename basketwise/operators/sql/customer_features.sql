-- Spend, months, spend per month, top channel and age of registered buyers.
WITH v AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
  FROM purchases
  WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
),
e AS (
  SELECT customer_id, article_id, t_dat,
         COUNT(price) OVER w AS day_count,
         COALESCE(SUM(price) OVER w, 0.0) AS day_spend,
         price, sales_channel_id,
         CAST(DATE '2025-01-01' - t_dat AS INTEGER) AS date_diff
  FROM v WINDOW w AS (PARTITION BY customer_id, article_id, t_dat)
)
, ms AS (SELECT customer_id, SUM(day_spend) AS total_spend, COUNT(DISTINCT date_trunc('month', t_dat)) AS active_months FROM e GROUP BY 1),
cc AS (SELECT customer_id, sales_channel_id, COUNT(*) AS n FROM e GROUP BY 1, 2),
tc AS (SELECT customer_id, sales_channel_id AS top_channel FROM (
  SELECT customer_id, sales_channel_id, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, sales_channel_id) AS rk FROM cc) WHERE rk = 1)
SELECT ms.customer_id, ms.total_spend, ms.active_months, ms.total_spend / ms.active_months AS avg_per_month,
       CAST(tc.top_channel AS INTEGER) AS top_channel, s.age
FROM ms JOIN tc USING (customer_id) JOIN shoppers s USING (customer_id)
