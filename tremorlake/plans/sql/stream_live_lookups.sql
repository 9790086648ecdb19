WITH period_ends AS (
    SELECT epoch_us(unnest([
        TIMESTAMP '2025-03-08', TIMESTAMP '2025-03-15', TIMESTAMP '2025-03-22',
        TIMESTAMP '9999-12-31'
    ])) AS period_end
), so_far AS (
    SELECT region_year, period_end, count(*) AS num_quakes,
        count(*) FILTER (magnitude >= 5) AS num_strong_quakes
    FROM messages JOIN period_ends ON epoch_us(sent_at) < period_end
    GROUP BY ALL
), asked AS (
    SELECT request_id, region_year, min(period_end) AS period_end
    FROM requests JOIN period_ends ON epoch_us(requested_at) < period_end
    GROUP BY ALL
)
SELECT request_id, region_year,
    coalesce(b.num_quakes, 0) + coalesce(s.num_quakes, 0) AS num_quakes, b.avg_mag, b.max_mag,
    coalesce(b.num_strong_quakes, 0) + coalesce(s.num_strong_quakes, 0) AS num_strong_quakes
FROM asked
LEFT JOIN batch_store AS b USING (region_year)
LEFT JOIN so_far AS s USING (region_year, period_end)
