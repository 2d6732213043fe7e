-- Row, null and distinct counts of every raw column.
SELECT 'purchases' AS table_name, 't_dat' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("t_dat") AS n_null, COUNT(DISTINCT "t_dat") AS n_distinct FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("customer_id") AS n_null, COUNT(DISTINCT "customer_id") AS n_distinct FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'article_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("article_id") AS n_null, COUNT(DISTINCT "article_id") AS n_distinct FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'price' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("price") AS n_null, COUNT(DISTINCT "price") AS n_distinct FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'sales_channel_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("sales_channel_id") AS n_null, COUNT(DISTINCT "sales_channel_id") AS n_distinct FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'loaded_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("loaded_at") AS n_null, COUNT(DISTINCT "loaded_at") AS n_distinct FROM purchases
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("customer_id") AS n_null, COUNT(DISTINCT "customer_id") AS n_distinct FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'FN' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("FN") AS n_null, COUNT(DISTINCT "FN") AS n_distinct FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'Active' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("Active") AS n_null, COUNT(DISTINCT "Active") AS n_distinct FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'club_member_status' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("club_member_status") AS n_null, COUNT(DISTINCT "club_member_status") AS n_distinct FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'fashion_news_frequency' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("fashion_news_frequency") AS n_null, COUNT(DISTINCT "fashion_news_frequency") AS n_distinct FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'age' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("age") AS n_null, COUNT(DISTINCT "age") AS n_distinct FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'postal_code' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("postal_code") AS n_null, COUNT(DISTINCT "postal_code") AS n_distinct FROM shoppers
UNION ALL
SELECT 'articles' AS table_name, 'article_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("article_id") AS n_null, COUNT(DISTINCT "article_id") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'product_code' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("product_code") AS n_null, COUNT(DISTINCT "product_code") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'prod_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("prod_name") AS n_null, COUNT(DISTINCT "prod_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'product_type_no' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("product_type_no") AS n_null, COUNT(DISTINCT "product_type_no") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'product_type_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("product_type_name") AS n_null, COUNT(DISTINCT "product_type_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'product_group_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("product_group_name") AS n_null, COUNT(DISTINCT "product_group_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'graphical_appearance_no' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("graphical_appearance_no") AS n_null, COUNT(DISTINCT "graphical_appearance_no") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'graphical_appearance_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("graphical_appearance_name") AS n_null, COUNT(DISTINCT "graphical_appearance_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'colour_group_code' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("colour_group_code") AS n_null, COUNT(DISTINCT "colour_group_code") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'colour_group_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("colour_group_name") AS n_null, COUNT(DISTINCT "colour_group_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'perceived_colour_value_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("perceived_colour_value_id") AS n_null, COUNT(DISTINCT "perceived_colour_value_id") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'perceived_colour_value_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("perceived_colour_value_name") AS n_null, COUNT(DISTINCT "perceived_colour_value_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'perceived_colour_master_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("perceived_colour_master_id") AS n_null, COUNT(DISTINCT "perceived_colour_master_id") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'perceived_colour_master_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("perceived_colour_master_name") AS n_null, COUNT(DISTINCT "perceived_colour_master_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'department_no' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("department_no") AS n_null, COUNT(DISTINCT "department_no") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'department_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("department_name") AS n_null, COUNT(DISTINCT "department_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'index_code' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("index_code") AS n_null, COUNT(DISTINCT "index_code") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'index_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("index_name") AS n_null, COUNT(DISTINCT "index_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'index_group_no' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("index_group_no") AS n_null, COUNT(DISTINCT "index_group_no") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'index_group_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("index_group_name") AS n_null, COUNT(DISTINCT "index_group_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'section_no' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("section_no") AS n_null, COUNT(DISTINCT "section_no") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'section_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("section_name") AS n_null, COUNT(DISTINCT "section_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'garment_group_no' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("garment_group_no") AS n_null, COUNT(DISTINCT "garment_group_no") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'garment_group_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("garment_group_name") AS n_null, COUNT(DISTINCT "garment_group_name") AS n_distinct FROM articles
UNION ALL
SELECT 'articles' AS table_name, 'detail_desc' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT("detail_desc") AS n_null, COUNT(DISTINCT "detail_desc") AS n_distinct FROM articles
