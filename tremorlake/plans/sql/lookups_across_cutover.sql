WITH totals AS (
    SELECT region_year, count(*) FILTER (is_early) AS early_quakes, count(*) AS num_quakes,
        avg(mag) FILTER (is_batch) AS avg_mag, max(mag) FILTER (is_batch) AS max_mag,
        count(*) FILTER (mag >= 5) AS num_strong_quakes
    FROM (
        SELECT region_year, mag_number AS mag, true AS is_batch, true AS is_early FROM counted
        UNION ALL
        SELECT region_year, magnitude, epoch_us(sent_at) < epoch_us(TIMESTAMP '2025-03-15'),
            epoch_us(sent_at) < epoch_us(TIMESTAMP '2025-03-22')
        FROM messages
    )
    GROUP BY region_year
)
SELECT request_id, coalesce(early_quakes, 0) AS quakes_before,
    coalesce(early_quakes, 0) AS quakes_after, coalesce(num_quakes, 0) AS num_quakes, avg_mag,
    max_mag, coalesce(num_strong_quakes, 0) AS num_strong_quakes
FROM requests LEFT JOIN totals USING (region_year)
