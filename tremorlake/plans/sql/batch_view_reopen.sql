SELECT stage, region, year, count(*) AS num_quakes, avg(mag_number) AS avg_mag,
    max(mag_number) AS max_mag, count(*) FILTER (mag_number >= 5) AS num_strong_quakes
FROM (
    SELECT 'interrupted' AS stage, * FROM raw_rows WHERE (year = '2024') = (file_name IS NOT NULL)
    UNION ALL
    SELECT 'replaced', * FROM download_rows
)
WHERE is_counted
GROUP BY ALL
