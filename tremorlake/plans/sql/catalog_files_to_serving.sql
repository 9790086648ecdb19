SELECT region || '_' || year AS region_year, region, year, count(*) AS num_quakes,
    avg(mag_number) AS avg_mag, max(mag_number) AS max_mag,
    count(*) FILTER (mag_number >= 5) AS num_strong_quakes
FROM download_rows
WHERE is_counted
GROUP BY ALL
