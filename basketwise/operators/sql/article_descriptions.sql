-- One description per article: text columns joined by spaces, nulls as empty text.
SELECT article_id, concat_ws(' ', COALESCE(prod_name, ''), COALESCE(product_type_name, ''), COALESCE(product_group_name, ''), COALESCE(graphical_appearance_name, ''), COALESCE(colour_group_name, ''), COALESCE(perceived_colour_value_name, ''), COALESCE(perceived_colour_master_name, ''), COALESCE(department_name, ''), COALESCE(index_name, ''), COALESCE(index_group_name, ''), COALESCE(section_name, ''), COALESCE(garment_group_name, ''), COALESCE(detail_desc, '')) AS description FROM articles
