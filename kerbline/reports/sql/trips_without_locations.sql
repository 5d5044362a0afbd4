SELECT count(*) AS trip_count FROM fhv_trips WHERE coalesce(pulocationid, dolocationid) IS NULL
