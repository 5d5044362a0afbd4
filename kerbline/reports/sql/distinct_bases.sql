SELECT count(DISTINCT affiliated_base_number) AS distinct_bases FROM fhv_trips
