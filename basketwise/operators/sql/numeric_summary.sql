-- Count, mean, deviation, min, quartiles and max of numeric columns.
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
, feat AS (SELECT ms.customer_id, ms.total_spend, ms.active_months, ms.total_spend / ms.active_months AS avg_per_month,
       CAST(tc.top_channel AS INTEGER) AS top_channel, s.age
FROM ms JOIN tc USING (customer_id) JOIN shoppers s USING (customer_id))
SELECT 'purchases' AS table_name, 'price' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(price AS DOUBLE) AS x FROM purchases WHERE NOT isnan(price) OR price IS NULL)
UNION ALL
SELECT 'purchases' AS table_name, 'sales_channel_id' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(sales_channel_id AS DOUBLE) AS x FROM purchases)
UNION ALL
SELECT 'shoppers' AS table_name, 'age' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(age AS DOUBLE) AS x FROM shoppers)
UNION ALL
SELECT 'customer_features' AS table_name, 'total_spend' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(total_spend AS DOUBLE) AS x FROM feat)
UNION ALL
SELECT 'customer_features' AS table_name, 'active_months' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(active_months AS DOUBLE) AS x FROM feat)
UNION ALL
SELECT 'customer_features' AS table_name, 'avg_per_month' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(avg_per_month AS DOUBLE) AS x FROM feat)
UNION ALL
SELECT 'customer_features' AS table_name, 'top_channel' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(top_channel AS DOUBLE) AS x FROM feat)
UNION ALL
SELECT 'customer_features' AS table_name, 'age' AS column_name, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM (SELECT CAST(age AS DOUBLE) AS x FROM feat)
