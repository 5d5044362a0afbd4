SELECT pickup_datetime::DATE AS pickup_date, count(*) AS row_count,
       count(DISTINCT affiliated_base_number) AS distinct_bases,
       min(affiliated_base_number) AS first_base, max(affiliated_base_number) AS last_base
FROM fhv_trips
GROUP BY ALL
