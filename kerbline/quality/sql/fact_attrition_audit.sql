WITH fates AS (
    SELECT service_type, source_month,
           CASE WHEN service_type <> 'FHV' AND vendorid IS NULL THEN 'no_vendor'
                WHEN version_no > 1 THEN 'duplicate'
                WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'null_location'
                WHEN origin.locationid IS NULL OR destination.locationid IS NULL THEN 'unmatched_location'
                WHEN 'Unknown' IN (origin.borough, destination.borough) THEN 'unknown_borough'
                ELSE 'fact' END AS fate
    FROM (SELECT * FROM $numbered_taxi_trips UNION ALL BY NAME SELECT 'FHV' AS service_type, * FROM fhv_trips)
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
)
SELECT service_type, source_month, count(*) AS raw_rows,
       count(*) FILTER (fate = 'no_vendor') AS no_vendor,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'null_location') AS null_location,
       count(*) FILTER (fate = 'unmatched_location') AS unmatched_location,
       count(*) FILTER (fate = 'unknown_borough') AS unknown_borough,
       count(*) FILTER (fate = 'fact') AS fact_rows
FROM fates
GROUP BY ALL
