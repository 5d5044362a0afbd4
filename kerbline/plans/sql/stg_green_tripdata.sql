SELECT * EXCLUDE (service_type) FROM $staged_taxi_trips WHERE service_type = 'Green'
