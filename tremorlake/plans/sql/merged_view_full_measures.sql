SELECT region_year, coalesce(sum(quakes), 0)::BIGINT AS num_quakes,
    sum(mean * quakes) FILTER (quakes > 0) / sum(quakes) FILTER (quakes > 0 AND mean IS NOT NULL)
        AS avg_mag,
    max(greatest) AS max_mag, coalesce(sum(strong), 0)::BIGINT AS num_strong_quakes
FROM (
    SELECT region_year, num_quakes AS quakes, avg_mag AS mean, max_mag AS greatest,
        num_strong_quakes AS strong
    FROM batch_store
    UNION ALL
    SELECT region_year, 1, magnitude, magnitude, (magnitude >= 5)::BIGINT FROM messages
)
GROUP BY region_year
