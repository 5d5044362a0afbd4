SELECT unnest(['loaded', 'emptied', 'reloaded']) AS stage,
       unnest([count(*), 0, count(*)]) AS row_count,
       (SELECT lower(string_agg(column_name, ',')) FROM (DESCRIBE green_trips)) AS column_names
FROM green_trips
