SELECT service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, abs(total) AS amount,
       count(*) FILTER (total < 0) AS refunds, count(*) FILTER (total > 0) AS charges,
       greatest(-sum(sign(total)), 0)::BIGINT AS unmatched_refunds
FROM (SELECT *, TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9))::DECIMAL(38, 2) AS total FROM $pooled_taxi_trips)
GROUP BY ALL
HAVING refunds > 0
