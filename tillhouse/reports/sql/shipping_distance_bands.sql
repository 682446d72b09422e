WITH homes AS (
    SELECT customer_id, radians(home_location_lat) AS lat, radians(home_location_long) AS long
    FROM accounts
    WHERE abs(home_location_lat) <= 90 AND abs(home_location_long) <= 180
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lat, long) = 1
),
trips AS (
    SELECT *, radians(shipment_location_lat) AS to_lat, radians(shipment_location_long) AS to_long,
        sin((to_lat - lat) / 2) ** 2 + cos(lat) * cos(to_lat) * sin((to_long - long) / 2) ** 2 AS h,
        CASE WHEN abs(shipment_location_lat) <= 90 AND abs(shipment_location_long) <= 180
            THEN 2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h)))
        END AS km
    FROM paid_orders LEFT JOIN homes USING (customer_id)
)
SELECT list_max([start FOR start IN [0, 10, 100, 500, 1000] IF start <= km]) AS band_from_km,
    count(*) AS paid_orders, avg(km) AS avg_km, avg(shipment_fee) AS avg_fee,
    avg((epoch_us(shipment_date_limit) - epoch_us(created_at)) / 3600e6) AS avg_lead_hours
FROM trips
GROUP BY band_from_km
