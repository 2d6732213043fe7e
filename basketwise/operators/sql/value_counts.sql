-- Frequency of each stored category value.
SELECT 'club_member_status' AS column_name, club_member_status AS value, COUNT(*) AS n FROM shoppers WHERE club_member_status IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'fashion_news_frequency', fashion_news_frequency, COUNT(*) FROM shoppers WHERE fashion_news_frequency IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'index_group_name', index_group_name, COUNT(*) FROM articles WHERE index_group_name IS NOT NULL GROUP BY 2
