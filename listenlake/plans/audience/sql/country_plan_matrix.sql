WITH countries AS (
    SELECT country, avg(price)::DOUBLE AS mean_price
    FROM users u LEFT JOIN subscriptions s ON s.id = u.subscription_id
    GROUP BY country
), cells AS (
    SELECT *, unnest((SELECT list(id) FROM subscriptions)) AS plan_id FROM countries
)
SELECT c.country, s.id AS subscription_id, s.name AS subscription_name, count(u.id) AS user_count,
       (count(u.id) * s.price)::DECIMAL(20, 2) AS revenue, c.mean_price AS country_mean_price
FROM cells c
JOIN subscriptions s ON s.id = c.plan_id
LEFT JOIN users u ON u.subscription_id = s.id AND u.country IS NOT DISTINCT FROM c.country
GROUP BY c.country, c.mean_price, s.id, s.name, s.price
