-- Unit-length TF-IDF weights of every article description.
WITH d AS (SELECT article_id, concat_ws(' ', COALESCE(prod_name, ''), COALESCE(product_type_name, ''), COALESCE(product_group_name, ''), COALESCE(graphical_appearance_name, ''), COALESCE(colour_group_name, ''), COALESCE(perceived_colour_value_name, ''), COALESCE(perceived_colour_master_name, ''), COALESCE(department_name, ''), COALESCE(index_name, ''), COALESCE(index_group_name, ''), COALESCE(section_name, ''), COALESCE(garment_group_name, ''), COALESCE(detail_desc, '')) AS description FROM articles),
t AS (SELECT article_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}')) AS term FROM d),
c AS (SELECT article_id, term, COUNT(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT term, COUNT(*) AS df FROM c GROUP BY 1),
n AS (SELECT COUNT(*) AS docs FROM d),
w AS (SELECT c.article_id, c.term, c.tf * (ln((1.0 + n.docs) / (1.0 + df.df)) + 1.0) AS raw FROM c JOIN df USING (term), n)
SELECT article_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY article_id)) AS weight FROM w
