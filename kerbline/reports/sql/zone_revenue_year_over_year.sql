WITH months AS (
    SELECT revenue_zone, service_type, revenue_month::DATE AS revenue_month,
           coalesce(revenue_monthly_total_amount, 0) AS revenue
    FROM $monthly_zone_revenue
    WHERE revenue_month IS NOT NULL
)
SELECT months.*, last_month.revenue AS previous_month_revenue, last_year.revenue AS previous_year_revenue,
       CASE WHEN last_year.revenue > 0 THEN (months.revenue - last_year.revenue)::DOUBLE / last_year.revenue::DOUBLE END
           AS year_growth
FROM months
LEFT JOIN months AS last_month
    ON last_month.revenue_zone IS NOT DISTINCT FROM months.revenue_zone
    AND last_month.service_type = months.service_type
    AND last_month.revenue_month = months.revenue_month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.revenue_zone IS NOT DISTINCT FROM months.revenue_zone
    AND last_year.service_type = months.service_type
    AND last_year.revenue_month = months.revenue_month - INTERVAL 12 MONTH
