WITH facts AS (SELECT * FROM $fact_trips),
partnered AS (
    SELECT pickup_locationid, dropoff_locationid, facts.service_type, facts.tripid, count(*) - 1 AS partners
    FROM facts
    JOIN facts AS other USING (pickup_locationid, dropoff_locationid)
    WHERE abs(epoch_us(facts.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 300000000
    GROUP BY ALL
)
SELECT pickup_locationid, dropoff_locationid, count(*) AS trip_count,
       count(*) FILTER (partners > 0) AS poolable_trips, (sum(partners) // 2)::BIGINT AS pair_count
FROM partnered
GROUP BY ALL
HAVING pair_count > 0
