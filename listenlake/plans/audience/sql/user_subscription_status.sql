SELECT u.id AS user_id, username, s.name AS subscription_name, price, if(price > 0, 'paid', 'free') AS status,
       (price * (SELECT count(price) FROM subscriptions) > (SELECT sum(price) FROM subscriptions)) IS TRUE
           AS above_mean_price
FROM users u LEFT JOIN subscriptions s ON s.id = u.subscription_id
