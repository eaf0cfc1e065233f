SELECT a.id AS artist_id, a.name AS artist_name, a.country, a.start_year,
       (a.country IN (SELECT country FROM users GROUP BY country HAVING count(*) > 3)) IS TRUE AS has_home_audience,
       (a.start_year < ANY (SELECT start_year FROM artists WHERE country = 'RU')) IS TRUE AS before_any_from_country,
       EXISTS (SELECT 1 FROM artists b WHERE b.id = 1 AND b.country = a.country AND b.start_year = a.start_year)
           AS peer_of_anchor
FROM artists a
