-- Shoppers with the two documented defaults filled.
SELECT customer_id, FN, Active, COALESCE(club_member_status, 'ACTIVE') AS club_member_status,
       COALESCE(fashion_news_frequency, 'NONE') AS fashion_news_frequency, age, postal_code
FROM shoppers
