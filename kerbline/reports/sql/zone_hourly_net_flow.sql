WITH ends AS (
    SELECT pulocationid AS locationid, pickup_datetime AS moment, -1 AS flow FROM $pooled_taxi_trips
    UNION ALL
    SELECT dolocationid, dropoff_datetime, 1 FROM $pooled_taxi_trips
),
hours AS (
    SELECT locationid, date_trunc('hour', moment) AS hour_start, count(*) FILTER (flow < 0) AS departures,
           count(*) FILTER (flow > 0) AS arrivals, sum(flow)::BIGINT AS net_flow
    FROM ends
    JOIN $known_zones USING (locationid)
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT AS net_flow_today
FROM hours
