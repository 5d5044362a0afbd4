WITH messages AS (
    SELECT 'rides' AS topic, affiliated_base_number AS msg_key,
           [
               dispatching_base_num,
               strftime(pickup_datetime, '%Y-%m-%dT%H:%M:%S.%gZ'),
               strftime(dropoff_datetime, '%Y-%m-%dT%H:%M:%S.%gZ'),
               pulocationid::VARCHAR,
               dolocationid::VARCHAR,
               if(isfinite(sr_flag), sr_flag::VARCHAR, NULL),
               affiliated_base_number
           ] AS fields
    FROM fhv_trips
)
SELECT * FROM $packed_messages
