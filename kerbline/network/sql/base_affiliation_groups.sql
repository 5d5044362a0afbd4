WITH RECURSIVE pairs AS (
    SELECT if(regexp_full_match(a, '[A-Z][0-9]+'), a, NULL) AS a, if(regexp_full_match(b, '[A-Z][0-9]+'), b, NULL) AS b
    FROM (
        SELECT upper(trim(dispatching_base_num, ' ')) AS a, upper(trim(affiliated_base_number, ' ')) AS b FROM fhv_trips
    )
),
links AS (SELECT DISTINCT unnest([a, b]) AS a, unnest([b, a]) AS b FROM pairs),
reached AS (
    SELECT a AS base_number, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT base_number, b FROM reached JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT base_number, min(other) AS group_id, count(*) AS group_size, coalesce(sum(trips), 0)::BIGINT AS group_trips
FROM reached
LEFT JOIN (SELECT a AS other, count(*) AS trips FROM pairs GROUP BY ALL) USING (other)
GROUP BY ALL
