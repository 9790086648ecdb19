WITH actions AS (
    SELECT visitor_id, received_at AS acted_at, true AS is_form,
        CASE WHEN reason IS NULL THEN region || '_' || year_number END AS region_year
    FROM checked_forms
    UNION ALL
    SELECT visitor_id, requested_at, false,
        CASE WHEN region <> '' AND year <> '' THEN region || '_' || year END
    FROM lookup_requests
),
paused AS (
    SELECT *,
        epoch_us(acted_at) - lag(epoch_us(acted_at)) OVER (PARTITION BY visitor_id ORDER BY acted_at)
            AS pause
    FROM actions
    WHERE visitor_id IS NOT NULL
),
visits AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY visitor_id ORDER BY acted_at)
        AS visit
    FROM paused
),
reported AS (
    SELECT *, min(acted_at) FILTER (is_form AND region_year IS NOT NULL)
        OVER (PARTITION BY visitor_id, visit, region_year) AS reported_at
    FROM visits
)
SELECT visitor_id, min(acted_at) AS started_at, max(acted_at) AS ended_at,
    count(*) FILTER (is_form) AS num_forms, count(*) FILTER (NOT is_form) AS num_lookups,
    count(*) FILTER (NOT is_form AND reported_at < acted_at) AS num_own_lookups
FROM reported
GROUP BY visitor_id, visit
