SELECT event_time, year, mag_number AS mag, region, mag_number >= 5 AS is_strong,
    region || '_' || year AS region_year
FROM catalog_rows
WHERE year IS NOT NULL AND mag_number IS NOT NULL
