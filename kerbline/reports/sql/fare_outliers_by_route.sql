WITH fares AS (
    SELECT service_type, vendorid, pickup_datetime, pulocationid, dolocationid,
           TRY_CAST(fare_amount::VARCHAR AS DECIMAL(38, 9))::DECIMAL(38, 2) AS fare
    FROM $pooled_taxi_trips
    WHERE fare > 0
),
routes AS (
    SELECT pulocationid, dolocationid, list_sort(list(fare))[ceil(count(*) / 4)::BIGINT] AS fare_q1,
           list_sort(list(fare))[ceil(3 * count(*) / 4)::BIGINT] AS fare_q3, count(*) AS route_trips
    FROM fares
    GROUP BY ALL
)
SELECT * RENAME (fare AS fare_amount)
FROM fares
JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 10 AND greatest(fare - fare_q3, fare_q1 - fare) > 3 * (fare_q3 - fare_q1)
