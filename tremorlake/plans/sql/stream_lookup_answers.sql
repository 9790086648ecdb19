SELECT request_id, region_year, coalesce(num_quakes, 0) AS num_quakes, avg_mag, max_mag,
    coalesce(num_strong_quakes, 0) AS num_strong_quakes
FROM requests LEFT JOIN merged USING (region_year)
