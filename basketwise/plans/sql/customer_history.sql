-- Every valid purchase of the customers in the request table, with descriptions.
WITH d AS (SELECT article_id, concat_ws(' ', COALESCE(prod_name, ''), COALESCE(product_type_name, ''), COALESCE(product_group_name, ''), COALESCE(graphical_appearance_name, ''), COALESCE(colour_group_name, ''), COALESCE(perceived_colour_value_name, ''), COALESCE(perceived_colour_master_name, ''), COALESCE(department_name, ''), COALESCE(index_name, ''), COALESCE(index_group_name, ''), COALESCE(section_name, ''), COALESCE(garment_group_name, ''), COALESCE(detail_desc, '')) AS description FROM articles)
SELECT p.customer_id, CAST(p.t_dat AS DATE) AS t_dat, p.article_id, CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, p.sales_channel_id, d.description
FROM purchases p LEFT JOIN d ON d.article_id = p.article_id
WHERE p.t_dat IS NOT NULL AND p.article_id IS NOT NULL AND p.customer_id IN (SELECT customer_id FROM rec_requests WHERE customer_id IS NOT NULL)
