-- Thirty equal-width bins of shopper age.
WITH vals AS (SELECT CAST(age AS DOUBLE) AS v FROM shoppers WHERE age IS NOT NULL),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM vals),
p AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1 ELSE 30 END AS nb, (hi - lo) / 30 AS w FROM b WHERE lo IS NOT NULL),
x AS (SELECT vals.v, p.* FROM vals, p),
b0 AS (SELECT v, lo, hi, nb, w, CASE WHEN hi = lo THEN 1 ELSE LEAST(GREATEST(CAST(floor((v - lo) / w) AS INTEGER) + 1, 1), 30) END AS b FROM x),
b1 AS (SELECT v, lo, hi, nb, w, CASE WHEN hi <> lo AND b < 30 AND v >= lo + b * w THEN b + 1 ELSE b END AS b FROM b0),
b2 AS (SELECT CASE WHEN hi <> lo AND b > 1 AND v < lo + (b - 1) * w THEN b - 1 ELSE b END AS b FROM b1),
cnt AS (SELECT b, COUNT(*) AS n FROM b2 GROUP BY 1),
bins AS (SELECT CAST(g.generate_series AS INTEGER) AS bin, p.* FROM p, generate_series(1, p.nb) g)
SELECT bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS lo, CASE WHEN hi = lo THEN hi ELSE lo + bin * w END AS hi,
       COALESCE(cnt.n, 0) AS n
FROM bins LEFT JOIN cnt ON cnt.b = bins.bin
