SELECT count(DISTINCT affiliated_base_number) AS distinct_bases
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-03-01 00:00:00' AND pickup_datetime <= TIMESTAMP '2019-03-31 00:00:00'
