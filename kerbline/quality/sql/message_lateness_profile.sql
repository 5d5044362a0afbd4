SELECT topic, msg_partition, count(*) AS records, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness > 15000) AS over_15_seconds, count(*) FILTER (lateness > 300000) AS over_5_minutes,
       max(lateness) AS max_lateness_ms
FROM (
    SELECT *, (max(sent) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - sent) // 1000 AS lateness
    FROM (SELECT *, epoch_us(msg_time) AS sent FROM ride_messages)
)
GROUP BY ALL
