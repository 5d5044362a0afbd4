SELECT *, min(source_month) OVER same_key AS first_source_month
FROM yellow_trips
WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
WINDOW same_key AS (PARTITION BY vendorid, tpep_pickup_datetime)
QUALIFY row_number() OVER (same_key ORDER BY source_month DESC, yellow_trips) = 1
