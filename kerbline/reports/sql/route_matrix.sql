WITH routes AS (
    SELECT pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone,
           count(*) AS trip_count, sum(total_amount) AS total_amount
    FROM $fact_trips
    GROUP BY ALL
)
SELECT routes.* EXCLUDE (total_amount), coalesce(back.trip_count, 0) AS reverse_trip_count, routes.total_amount,
       routes.trip_count / sum(routes.trip_count) OVER (PARTITION BY routes.pickup_locationid) AS origin_share,
       row_number() OVER (
           PARTITION BY routes.pickup_locationid ORDER BY routes.trip_count DESC, routes.dropoff_locationid
       )::INTEGER AS destination_rank
FROM routes
LEFT JOIN routes AS back
    ON back.pickup_locationid = routes.dropoff_locationid AND back.dropoff_locationid = routes.pickup_locationid
