SELECT outcome, count(*) AS num_rows, count(*) / (SELECT count(*) FROM quake_catalog) AS share
FROM (
    SELECT CASE WHEN event_time IS NULL THEN 'no_time'
        WHEN event_time = 'time' THEN 'header'
        WHEN year IS NULL THEN 'bad_year'
        WHEN mag_number IS NULL THEN 'bad_mag'
        WHEN coalesce(region, '') = '' THEN 'no_region'
        ELSE 'kept'
    END AS outcome
    FROM catalog_rows
)
GROUP BY outcome
