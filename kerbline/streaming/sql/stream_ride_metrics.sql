SELECT to_timestamp(floor(epoch(msg_time) / 10) * 10) AS window_start, window_start + INTERVAL 10 SECOND AS window_end,
       pulocationid, count(*) AS ride_count, pulocationid::VARCHAR AS msg_key
FROM $ride_records
GROUP BY ALL
