SELECT region, year, count(*) AS num_quakes, avg(mag_number) AS avg_mag, max(mag_number) AS max_mag,
    count(*) FILTER (mag_number >= 5) AS num_strong_quakes
FROM (
    SELECT * FROM catalog_rows WHERE id <> '' AND updated <> '' AND updated < '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
)
WHERE is_counted
GROUP BY ALL
