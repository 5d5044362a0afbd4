-- A chain starts with a ride at whose pickup no earlier ride is still under way.
WITH rides AS (
    SELECT upper(trim(dispatching_base_num, ' ')) AS base_number, pickup_datetime, dropoff_datetime
    FROM fhv_trips
    WHERE sr_flag = 1 AND base_number <> ''
        AND dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
),
starts AS (
    SELECT DISTINCT base_number, pickup_datetime AS chain_start
    FROM rides
    ANTI JOIN rides AS earlier ON earlier.base_number = rides.base_number
        AND earlier.pickup_datetime < rides.pickup_datetime AND rides.pickup_datetime < earlier.dropoff_datetime
)
SELECT rides.base_number, chain_start, max(dropoff_datetime) AS chain_end, count(*) AS ride_count
FROM rides
ASOF JOIN starts ON starts.base_number = rides.base_number AND pickup_datetime >= chain_start
GROUP BY ALL
