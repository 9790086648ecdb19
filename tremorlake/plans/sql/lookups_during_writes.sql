-- The live answers are taken after the first 12 daily deliveries, which end on 16 March.
WITH totals AS (
    SELECT region_year,
        count(*) FILTER (sent < epoch_us(TIMESTAMP '2025-03-04')) AS held_quakes,
        count(*) FILTER (sent < epoch_us(TIMESTAMP '2025-03-16')) AS live_quakes,
        count(*) AS num_quakes, count(*) FILTER (mag >= 5) AS num_strong_quakes
    FROM (
        SELECT region_year, mag_number AS mag, 0 AS sent FROM counted
        UNION ALL
        SELECT region_year, magnitude, epoch_us(sent_at) FROM messages
    )
    GROUP BY region_year
)
SELECT request_id, coalesce(COLUMNS('(.*_quakes)'), 0) AS '\1'
FROM requests LEFT JOIN totals USING (region_year)
