WITH unquoted AS (
    SELECT region, is_valid,
        coalesce(year, CASE WHEN json_type(doc, '$.year') = 'VARCHAR'
            AND regexp_full_match(doc ->> '$.year', '-?(0|[1-9]\d*)')
            THEN TRY_CAST(doc ->> '$.year' AS INTEGER)
        END) AS year,
        coalesce(magnitude, CASE WHEN json_type(doc, '$.magnitude') = 'VARCHAR'
            AND regexp_full_match(doc ->> '$.magnitude', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN TRY_CAST(doc ->> '$.magnitude' AS DOUBLE)
        END) AS magnitude
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM checked_messages)
)
SELECT region || '_' || year AS region_year, count(*) AS num_quakes,
    count(*) FILTER (magnitude >= 5) AS num_strong_quakes,
    count(*) FILTER (NOT is_valid) AS num_recovered
FROM unquoted
WHERE region IS NOT NULL AND year IS NOT NULL AND isfinite(magnitude)
GROUP BY ALL
