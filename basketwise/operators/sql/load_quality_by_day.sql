-- Rows per load day with null days, customers, articles and prices, and zero prices.
SELECT CAST(loaded_at AS DATE) AS load_date,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE t_dat IS NULL) AS null_day,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       COUNT(*) FILTER (WHERE article_id IS NULL) AS null_article,
       COUNT(*) FILTER (WHERE price IS NULL OR isnan(price)) AS null_price,
       COUNT(*) FILTER (WHERE price = 0) AS zero_price
FROM purchases
GROUP BY 1
