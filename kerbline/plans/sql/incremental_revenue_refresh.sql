WITH early_green AS (SELECT * FROM green_trips WHERE source_month <= '2019-12'),
early_yellow AS (SELECT * FROM yellow_trips WHERE source_month <= '2019-12'),
first_mart AS (
    WITH green_trips AS (SELECT * FROM early_green), yellow_trips AS (SELECT * FROM early_yellow)
    SELECT * FROM $monthly_zone_revenue
)
SELECT mart.revenue_zone, mart.revenue_month, mart.service_type, mart.total_monthly_trips,
       mart.revenue_monthly_total_amount, coalesce(first_mart.total_monthly_trips, 0) AS trips_before
FROM $monthly_zone_revenue AS mart
LEFT JOIN first_mart
    ON first_mart.revenue_zone IS NOT DISTINCT FROM mart.revenue_zone
    AND first_mart.revenue_month IS NOT DISTINCT FROM mart.revenue_month
    AND first_mart.service_type = mart.service_type
