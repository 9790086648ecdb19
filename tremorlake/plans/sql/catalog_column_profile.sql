SELECT column_name, count(*) FILTER (value IS NULL) AS num_null,
    count(*) FILTER (value = '') AS num_empty, count(DISTINCT value) AS num_distinct,
    max(length(value))::INTEGER AS max_length, count(number) AS num_numbers,
    min(number) AS min_number, max(number) AS max_number
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(
                value, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AND isfinite(TRY_CAST(value AS DOUBLE))
            THEN TRY_CAST(value AS DOUBLE)
        END AS number
    FROM quake_catalog UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY column_name
