SELECT request_id, region_year,
    coalesce(b.num_quakes, 0) + coalesce(s.num_quakes, 0) AS num_quakes, b.avg_mag, b.max_mag,
    coalesce(b.num_strong_quakes, 0) + coalesce(s.num_strong_quakes, 0) AS num_strong_quakes
FROM requests
LEFT JOIN batch_store AS b USING (region_year)
LEFT JOIN speed_view AS s USING (region_year)
