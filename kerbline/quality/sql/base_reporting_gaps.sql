WITH active AS (
    SELECT DISTINCT upper(trim(dispatching_base_num, ' ')) AS base_number, pickup_datetime::DATE AS pickup_date
    FROM fhv_trips
    WHERE year(pickup_datetime) = 2019 AND base_number <> ''
)
SELECT base_number, pickup_date + 1 AS gap_start,
       lead(pickup_date) OVER (PARTITION BY base_number ORDER BY pickup_date) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS gap_days
FROM active
QUALIFY gap_days >= 7
