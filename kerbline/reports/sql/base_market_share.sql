WITH bases AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, borough AS pickup_borough,
           upper(trim(dispatching_base_num, ' ')) AS base_number, count(*) AS trip_count
    FROM fhv_trips
    JOIN $known_zones ON locationid = pulocationid
    WHERE pickup_datetime IS NOT NULL AND base_number <> ''
    GROUP BY ALL
)
SELECT pickup_month, pickup_borough, row_number() OVER (market ORDER BY trip_count DESC, base_number)::INTEGER AS place,
       base_number, trip_count, trip_count / sum(trip_count) OVER market AS market_share,
       count(*) OVER market AS market_bases
FROM bases
WINDOW market AS (PARTITION BY pickup_month, pickup_borough)
QUALIFY place <= 5
