WITH counts AS (
    SELECT borough, pickup_datetime::DATE AS pickup_date, count(*) AS pickups
    FROM $pooled_taxi_trips
    JOIN $known_zones ON locationid = pulocationid
    WHERE year(pickup_datetime) IN (2019, 2020)
    GROUP BY ALL
),
series AS (
    SELECT borough, pickup_date, coalesce(pickups, 0) AS pickups
    FROM (
        SELECT borough, DATE '2019-01-01' + unnest(range(731))::INTEGER AS pickup_date
        FROM (SELECT DISTINCT borough FROM counts)
    )
    LEFT JOIN counts USING (borough, pickup_date)
)
SELECT today.*,
       avg(past.pickups) FILTER (today.pickup_date - past.pickup_date < 7) AS avg_7_days,
       avg(past.pickups) FILTER (
           today.pickup_date - past.pickup_date IN (7, 14, 21, 28) AND today.pickup_date > DATE '2019-01-28'
       ) AS usual_pickups,
       today.pickups / nullif(usual_pickups, 0) AS demand_ratio,
       (sum(past.pickups) FILTER (year(past.pickup_date) = year(today.pickup_date)))::BIGINT AS year_to_date
FROM series AS today
JOIN series AS past ON past.borough = today.borough AND past.pickup_date <= today.pickup_date
GROUP BY today.borough, today.pickup_date, today.pickups
