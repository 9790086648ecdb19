-- Named subqueries that the statements in this folder share.

-- Each line of a download but the first, split into the 22 fields.
download AS (
    SELECT file_name,
        f[1] AS event_time, f[2] AS latitude, f[3] AS longitude, f[4] AS depth, f[5] AS mag,
        f[6] AS magtype, f[7] AS nst, f[8] AS gap, f[9] AS dmin, f[10] AS rms, f[11] AS net,
        f[12] AS id, f[13] AS updated, f[14] AS place, f[15] AS type, f[16] AS horizontalerror,
        f[17] AS deptherror, f[18] AS magerror, f[19] AS magnst, f[20] AS status,
        f[21] AS locationsource, f[22] AS magsource
    FROM (
        SELECT file_name, [
            nullif(
                CASE WHEN field LIKE '"%'
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    ELSE field
                END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"?|[^,]*),', 1)
        ] AS f
        FROM catalog_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line, ' ') <> ''
    )
),

-- The rows of both sources with what is derived from them. `version` orders an event's rows.
raw_rows AS NOT MATERIALIZED (
    SELECT *,
        coalesce(year IS NOT NULL AND mag_number IS NOT NULL AND region <> '', false) AS is_counted
    FROM (
        SELECT *,
            nullif(regexp_extract(event_time, '^[0-9]{4}'), '') AS year,
            trim(regexp_replace(place, '(?s)^.*,[[:space:]]*', ''), ' ') AS region,
            CASE WHEN regexp_full_match(
                    COLUMNS('^(mag|latitude|longitude|depth)$'),
                    '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                AND isfinite(TRY_CAST(COLUMNS('^(mag|latitude|longitude|depth)$') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('^(mag|latitude|longitude|depth)$') AS DOUBLE)
            END AS '\1_number',
            CASE WHEN regexp_full_match(
                    COLUMNS('^(event_time|updated)$'),
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN epoch_ms(TRY_CAST(COLUMNS('^(event_time|updated)$') AS TIMESTAMP))
            END AS '\1_millis',
            [coalesce('+' || field, '') FOR field IN [
                updated, event_time, latitude, longitude, depth, mag, magtype, nst, gap, dmin, rms,
                net, place, type, horizontalerror, deptherror, magerror, magnst, status,
                locationsource, magsource
            ]] AS version
        FROM (
            SELECT NULL::VARCHAR AS file_name, * FROM quake_catalog
            UNION ALL
            SELECT * FROM download
        )
    )
),
catalog_rows AS NOT MATERIALIZED (SELECT * FROM raw_rows WHERE file_name IS NULL),
download_rows AS NOT MATERIALIZED (SELECT * FROM raw_rows WHERE file_name IS NOT NULL),
counted AS NOT MATERIALIZED (
    SELECT *, region || '_' || year AS region_year FROM catalog_rows WHERE is_counted
),
batch_view AS (
    SELECT region_year, region, year, count(*) AS num_quakes, avg(mag_number) AS avg_mag,
        max(mag_number) AS max_mag, count(*) FILTER (mag_number >= 5) AS num_strong_quakes
    FROM counted
    GROUP BY ALL
),

current_events AS (
    SELECT * FROM catalog_rows WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
),
earthquakes AS (
    SELECT * FROM current_events WHERE type = 'earthquake' AND mag_number BETWEEN -2 AND 10
),
timed AS (SELECT * FROM earthquakes WHERE region <> '' AND event_time_millis IS NOT NULL),
located AS (
    SELECT id, net, event_time_millis AS millis, mag_number AS mag, depth_number AS depth,
        latitude_number AS lat, longitude_number AS lon
    FROM earthquakes
    WHERE event_time_millis IS NOT NULL
        AND latitude_number BETWEEN -90 AND 90 AND longitude_number BETWEEN -180 AND 180
),
-- Pairs in which b is not before a, with their haversine distance. No limit exceeds two degrees.
pairs AS NOT MATERIALIZED (
    SELECT a, b, b.millis - a.millis AS lag,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        ))) AS km
    FROM (SELECT *, floor(lat / 2) + unnest([-1, 0, 1]) AS band FROM located) AS a
    JOIN located AS b ON a.band = floor(b.lat / 2) AND a.millis <= b.millis AND a.id <> b.id
),

checked_forms AS (
    SELECT *,
        CASE WHEN coalesce(region, '') = '' THEN 'region'
            WHEN year_number IS NULL THEN 'year'
            WHEN NOT coalesce(isfinite(magnitude_number), false) THEN 'magnitude'
        END AS reason
    FROM (
        SELECT *,
            TRY_CAST(regexp_extract(year, '^[[:space:]]*([+-]?\d+)', 1) AS INTEGER) AS year_number,
            regexp_extract(magnitude, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1)
                AS magnitude_text,
            TRY_CAST(magnitude_text AS DOUBLE) AS magnitude_number
        FROM quake_submissions
    )
),
accepted AS (
    SELECT submission_id, region, year_number AS year, magnitude_number AS magnitude,
        magnitude_text, region || '_' || year_number AS region_year
    FROM checked_forms
    WHERE reason IS NULL
),

checked_messages AS (
    SELECT partition_id, msg_offset, sent_at, value,
        doc ->> '$.region' AS region,
        CASE WHEN json_type(doc, '$.year') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.year' AS INTEGER)
        END AS year,
        CASE WHEN json_type(doc, '$.magnitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.magnitude' AS DOUBLE)
        END AS magnitude,
        coalesce(region IS NOT NULL AND year IS NOT NULL AND isfinite(magnitude), false) AS is_valid
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM quake_messages)
),
messages AS (
    SELECT partition_id, msg_offset, sent_at, region, year, magnitude,
        region || '_' || year AS region_year
    FROM checked_messages
    WHERE is_valid
),
records AS (SELECT DISTINCT * FROM messages),
speed_view AS (
    SELECT region_year, region, year::VARCHAR AS year, count(*) AS num_quakes,
        count(*) FILTER (magnitude >= 5) AS num_strong_quakes
    FROM messages
    GROUP BY ALL
),

newest_cells AS (
    SELECT *, CASE WHEN octet_length(value) = 8 THEN value::BIT END AS bits
    FROM (
        SELECT 'batch' AS store, * FROM stats_cells
        UNION ALL
        SELECT 'speed', * FROM speed_cells
    )
    QUALIFY written_at = max(written_at) OVER (PARTITION BY store, row_key, column_name)
),
stores AS (
    SELECT store, row_key AS region_year,
        decode(max(value) FILTER (column_name = 'q:region')) AS region,
        decode(max(value) FILTER (column_name = 'q:year')) AS year,
        max(bits::BIGINT) FILTER (column_name = 'q:num_quakes') AS num_quakes,
        max(bits::DOUBLE) FILTER (column_name = 'q:avg_mag' AND store = 'batch') AS avg_mag,
        max(bits::DOUBLE) FILTER (column_name = 'q:max_mag' AND store = 'batch') AS max_mag,
        max(bits::BIGINT) FILTER (column_name = 'q:num_strong_quakes') AS num_strong_quakes
    FROM newest_cells
    GROUP BY store, row_key
),
batch_store AS (SELECT * EXCLUDE (store) FROM stores WHERE store = 'batch'),
speed_store AS (
    SELECT region_year, num_quakes, num_strong_quakes FROM stores WHERE store = 'speed'
),
merged AS (
    SELECT region_year, b.region, b.year,
        coalesce(b.num_quakes, 0) + coalesce(s.num_quakes, 0) AS num_quakes, b.avg_mag, b.max_mag,
        coalesce(b.num_strong_quakes, 0) + coalesce(s.num_strong_quakes, 0) AS num_strong_quakes
    FROM batch_store AS b FULL JOIN speed_store AS s USING (region_year)
),
-- The first dropped digit of a double's exact expansion decides how it is rounded for display.
printed AS (
    SELECT region_year,
        CASE WHEN isfinite(avg_mag) THEN if(avg_mag < 0, '-', '') || round(
            regexp_extract(printf('%.80f', abs(avg_mag)), '\d+\.\d{3}')::DECIMAL(38, 3), 2)
            ELSE replace(replace(avg_mag::VARCHAR, 'inf', 'Infinity'), 'nan', 'NaN')
        END AS avg_mag,
        CASE WHEN isfinite(max_mag) THEN if(max_mag < 0, '-', '') || round(
            regexp_extract(printf('%.80f', abs(max_mag)), '\d+\.\d{2}')::DECIMAL(38, 2), 1)
            ELSE replace(replace(max_mag::VARCHAR, 'inf', 'Infinity'), 'nan', 'NaN')
        END AS max_mag
    FROM batch_store
),
requests AS (
    SELECT *, region || '_' || year AS region_year
    FROM lookup_requests
    WHERE region <> '' AND year <> ''
),

alias_links AS (
    SELECT alias_name, min(target_name) AS target_name
    FROM region_aliases
    WHERE alias_name <> '' AND target_name <> '' AND alias_name <> target_name
    GROUP BY alias_name
),
resolved_aliases AS (
    WITH RECURSIVE ending AS (
        SELECT alias_name, target_name AS canonical_name, 1 AS num_hops
        FROM alias_links
        WHERE target_name NOT IN (SELECT alias_name FROM alias_links)
        UNION ALL
        SELECT link.alias_name, canonical_name, num_hops + 1
        FROM alias_links AS link JOIN ending ON link.target_name = ending.alias_name
    )
    SELECT alias_name, canonical_name, num_hops FROM alias_links LEFT JOIN ending USING (alias_name)
)
