WITH checked AS (
    SELECT service_type, source_month,
           vendorid IS NULL AS missing_vendor,
           (dropoff_datetime >= pickup_datetime) IS NOT TRUE AS bad_times,
           (date_trunc('month', pickup_datetime) > try_strptime(source_month, '%Y-%m')) IS TRUE AS future_pickup,
           origin.locationid IS NULL OR destination.locationid IS NULL AS bad_location,
           (isfinite(trip_distance) AND trip_distance >= 0) IS NOT TRUE AS bad_distance,
           (isfinite(fare_amount) AND fare_amount >= 0 AND isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE
               AS bad_amount,
           (round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9)), 2) <> list_sum([
               coalesce(round(TRY_CAST(charge::VARCHAR AS DECIMAL(38, 9)), 2), 0)
               FOR charge IN [
                   fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                   improvement_surcharge, congestion_surcharge
               ]
           ])) IS TRUE AS total_mismatch
    FROM $pooled_taxi_trips
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
)
SELECT service_type, source_month, count(*) AS row_count,
       count_if(COLUMNS(* EXCLUDE (service_type, source_month)))::BIGINT,
       count(*) FILTER (NOT (
           missing_vendor OR bad_times OR future_pickup OR bad_location OR bad_distance OR bad_amount OR total_mismatch
       )) AS accepted
FROM checked
GROUP BY service_type, source_month
