WITH spelled AS (
    SELECT spelling, count(*) AS uses, count(*) FILTER (dispatched) AS dispatched
    FROM (
        SELECT unnest([dispatching_base_num, affiliated_base_number]) AS spelling, unnest([true, false]) AS dispatched
        FROM fhv_trips
    )
    GROUP BY spelling
)
SELECT upper(trim(spelling, ' ')) AS base_number, count(*) AS spellings,
       first(spelling ORDER BY uses DESC, spelling) AS usual_spelling,
       sum(dispatched)::BIGINT AS dispatched_trips, sum(uses - dispatched)::BIGINT AS affiliated_trips
FROM spelled
WHERE base_number <> ''
GROUP BY ALL
