SELECT s.id AS subscription_id, s.name AS subscription_name, price, count(u.id) AS user_count,
       (count(u.id) * price)::DECIMAL(20, 2) AS revenue, min(price) OVER () AS lowest_price,
       (avg(price) OVER ())::DOUBLE AS mean_price, max(price) OVER () AS highest_price
FROM subscriptions s LEFT JOIN users u ON u.subscription_id = s.id
GROUP BY s.id, s.name, price
