SELECT request_id,
    coalesce(nullif(stored.region, ''), requests.region) AS region,
    coalesce(nullif(stored.year, ''), requests.year) AS year,
    coalesce(num_quakes, 0) AS num_quakes,
    coalesce(printed.avg_mag, 'N/A') AS avg_mag,
    coalesce(printed.max_mag, 'N/A') AS max_mag,
    coalesce(num_strong_quakes, 0) AS num_strong_quakes
FROM requests
LEFT JOIN merged AS stored USING (region_year)
LEFT JOIN printed USING (region_year)
