-- The article code columns, _no renamed to _code.
SELECT article_id, product_code, product_type_no AS product_type_code, graphical_appearance_no AS graphical_appearance_code,
       colour_group_code, perceived_colour_value_id, perceived_colour_master_id, department_no AS department_code,
       index_code, index_group_no AS index_group_code, section_no AS section_code, garment_group_no AS garment_group_code
FROM articles
