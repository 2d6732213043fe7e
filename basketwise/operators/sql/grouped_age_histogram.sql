-- Buyers' age histograms per attribute value, on edges shared by all buyers.
WITH buyers AS (
  SELECT customer_id, age, COALESCE(club_member_status, 'ACTIVE') AS club_member_status,
         COALESCE(fashion_news_frequency, 'NONE') AS fashion_news_frequency, FN, Active
  FROM shoppers WHERE age IS NOT NULL AND customer_id IN (
    SELECT customer_id FROM purchases WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL)),
long AS (
  SELECT 'fashion_news_frequency' AS grouping, fashion_news_frequency AS group_value, CAST(age AS DOUBLE) AS v FROM buyers WHERE fashion_news_frequency IS NOT NULL
  UNION ALL SELECT 'club_member_status', club_member_status, age FROM buyers WHERE club_member_status IS NOT NULL
  UNION ALL SELECT 'FN', CAST(FN AS VARCHAR), age FROM buyers WHERE FN IS NOT NULL
  UNION ALL SELECT 'Active', CAST(Active AS VARCHAR), age FROM buyers WHERE Active IS NOT NULL),
p AS (SELECT MIN(age) * 1.0 AS lo, MAX(age) * 1.0 AS hi, CASE WHEN MIN(age) = MAX(age) THEN 1 ELSE 30 END AS nb, (MAX(age) - MIN(age)) / 30.0 AS w FROM buyers),
x AS (SELECT long.*, p.* FROM long, p),
b0 AS (SELECT grouping, group_value, v, lo, hi, w, CASE WHEN hi = lo THEN 1 ELSE LEAST(GREATEST(CAST(floor((v - lo) / w) AS INTEGER) + 1, 1), 30) END AS b FROM x),
b1 AS (SELECT grouping, group_value, v, lo, hi, w, CASE WHEN hi <> lo AND b < 30 AND v >= lo + b * w THEN b + 1 ELSE b END AS b FROM b0),
b2 AS (SELECT grouping, group_value, CASE WHEN hi <> lo AND b > 1 AND v < lo + (b - 1) * w THEN b - 1 ELSE b END AS b FROM b1),
cnt AS (SELECT grouping, group_value, b, COUNT(*) AS n FROM b2 GROUP BY 1, 2, 3),
grp AS (SELECT DISTINCT grouping, group_value FROM long),
bins AS (SELECT grp.grouping, grp.group_value, CAST(g.generate_series AS INTEGER) AS bin, p.* FROM grp, p, generate_series(1, p.nb) g)
SELECT bins.grouping, bins.group_value, bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS lo,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * w END AS hi, COALESCE(cnt.n, 0) AS n
FROM bins LEFT JOIN cnt ON cnt.grouping = bins.grouping AND cnt.group_value = bins.group_value AND cnt.b = bins.bin
