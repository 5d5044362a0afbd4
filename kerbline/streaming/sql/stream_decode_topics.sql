SELECT topic, nullif(decode(msg_key), '') AS msg_key, msg_time, decode(msg_value) AS msg_value
FROM ride_messages
WHERE topic IN ('rides', 'rides_metrics', 'rides_mirror')
