SELECT least(floor(lat), 89)::INTEGER AS lat_cell,
    if(lon = 180, -180, floor(lon))::INTEGER AS lon_cell,
    CASE WHEN depth < 70 THEN 'shallow'
        WHEN depth < 300 THEN 'intermediate'
        WHEN depth >= 300 THEN 'deep'
        ELSE 'unknown'
    END AS depth_class,
    count(*) AS num_quakes, avg(mag) AS avg_mag, max(mag) AS max_mag,
    count(*) FILTER (mag >= 5) AS num_strong_quakes
FROM located
GROUP BY ALL
