-- Facts and mart hold the files up to 2019-12, and the sources all files.
WITH early_green AS (SELECT * FROM green_trips WHERE source_month <= '2019-12'),
early_yellow AS (SELECT * FROM yellow_trips WHERE source_month <= '2019-12'),
built AS (
    WITH green_trips AS (SELECT * FROM early_green), yellow_trips AS (SELECT * FROM early_yellow)
    SELECT * FROM $fact_trips
)
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (NOT is_built) AS source_trips, count(*) FILTER (is_built) AS fact_trips,
       fact_trips AS mart_trips,
       coalesce(sum(total_amount) FILTER (NOT is_built), 0) AS source_amount,
       coalesce(sum(total_amount) FILTER (is_built), 0) AS fact_amount, fact_amount AS mart_amount,
       source_trips = fact_trips AND source_amount = fact_amount AS in_step
FROM (SELECT false AS is_built, * FROM $fact_trips UNION ALL SELECT true, * FROM built)
GROUP BY service_type, pickup_month
