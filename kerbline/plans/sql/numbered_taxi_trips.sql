-- Taxi trips numbered within their key; staging keeps version 1.
SELECT *,
       row_number() OVER (
           PARTITION BY service_type, vendorid, pickup_datetime
           ORDER BY dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count,
                    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                    improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, source_month
       ) AS version_no
FROM $pooled_taxi_trips
