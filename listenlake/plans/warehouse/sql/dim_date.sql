WITH days AS (SELECT listened_at::DATE AS d FROM listening_history UNION SELECT date_joined FROM users)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, isodow(d) AS day_of_week, dayname(d) AS day_name,
       weekofyear(d) AS week_of_year, month(d) AS month_number, monthname(d) AS month_name,
       quarter(d) AS quarter_number, year(d) AS year_number, isodow(d) IN (6, 7) AS is_weekend
FROM days
WHERE d IS NOT NULL
