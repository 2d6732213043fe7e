-- Each request's customer's ten latest purchases, with descriptions.
WITH v AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, sales_channel_id
  FROM purchases
  WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
)
, ra AS (SELECT customer_id, CAST(rk AS INTEGER) AS rank, article_id, t_dat FROM (
  SELECT customer_id, article_id, t_dat, row_number() OVER (PARTITION BY customer_id ORDER BY t_dat DESC, article_id) AS rk FROM v)
WHERE rk <= 10),
d AS (SELECT article_id, concat_ws(' ', COALESCE(prod_name, ''), COALESCE(product_type_name, ''), COALESCE(product_group_name, ''), COALESCE(graphical_appearance_name, ''), COALESCE(colour_group_name, ''), COALESCE(perceived_colour_value_name, ''), COALESCE(perceived_colour_master_name, ''), COALESCE(department_name, ''), COALESCE(index_name, ''), COALESCE(index_group_name, ''), COALESCE(section_name, ''), COALESCE(garment_group_name, ''), COALESCE(detail_desc, '')) AS description FROM articles)
SELECT q.request_id, ra.customer_id, ra.rank, ra.article_id, ra.t_dat, d.description
FROM rec_requests q JOIN ra ON ra.customer_id = q.customer_id LEFT JOIN d ON d.article_id = ra.article_id
