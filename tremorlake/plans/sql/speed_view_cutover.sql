SELECT region_year,
    count(*) FILTER (is_batch) AS batch_quakes,
    count(*) FILTER (is_batch AND mag >= 5) AS batch_strong,
    avg(mag) FILTER (is_batch) AS avg_mag,
    max(mag) FILTER (is_batch) AS max_mag,
    count(*) FILTER (NOT is_batch) AS speed_quakes,
    count(*) FILTER (NOT is_batch AND mag >= 5) AS speed_strong
FROM (
    SELECT region_year, mag_number AS mag, true AS is_batch FROM counted
    UNION ALL
    SELECT region_year, magnitude, epoch_us(sent_at) < epoch_us(TIMESTAMP '2025-03-15')
    FROM messages
)
GROUP BY region_year
