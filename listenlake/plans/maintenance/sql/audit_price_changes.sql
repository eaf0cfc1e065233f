WITH updates AS (
    SELECT DISTINCT seq, subscription_id, new_row.price AS new_price, changed_at
    FROM change_log WHERE table_name = 'subscriptions' AND op = 'update' AND 'price' IN set_columns
)
SELECT seq, subscription_id, lag(new_price, 1, s.price) OVER (PARTITION BY s.id ORDER BY seq) AS old_price,
       new_price, changed_at
FROM updates JOIN subscriptions s ON s.id = subscription_id
QUALIFY old_price IS DISTINCT FROM new_price
