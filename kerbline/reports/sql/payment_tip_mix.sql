WITH mix AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, payment_type_description,
           count(*) AS trip_count, coalesce(sum(fare_amount), 0) AS fares, coalesce(sum(tip_amount), 0) AS tips
    FROM $fact_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (fares, tips),
       trip_count / sum(trip_count) OVER (PARTITION BY service_type, pickup_month) AS trip_share,
       fares AS fare_amount, tips AS tip_amount, CASE WHEN fares > 0 THEN tips::DOUBLE / fares::DOUBLE END AS tip_rate
FROM mix
