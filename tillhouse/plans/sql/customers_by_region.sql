SELECT home_country, home_location, count(*) AS customers, min(first_join_date) AS first_joined
FROM customers GROUP BY ALL
