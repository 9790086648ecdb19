SELECT * REPLACE (
    CASE WHEN region <> '' THEN region
        WHEN contains(region_year, '_') THEN regexp_extract(region_year, '(?s)^(.*)_', 1)
    END AS region,
    CASE WHEN year <> '' THEN year
        WHEN contains(region_year, '_') THEN regexp_extract(region_year, '([^_]*)$', 1)
    END AS year
)
FROM merged
