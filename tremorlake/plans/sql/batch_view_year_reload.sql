SELECT region, year, count(*) AS num_quakes, avg(mag_number) AS avg_mag, max(mag_number) AS max_mag,
    count(*) FILTER (mag_number >= 5) AS num_strong_quakes
FROM raw_rows
WHERE is_counted AND (year = '2024') = (file_name IS NOT NULL)
GROUP BY ALL
