WITH early AS (
    SELECT accepted.* FROM accepted JOIN quake_submissions USING (submission_id)
    WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2025-03-15')
)
SELECT topic, region_year, count(*) AS num_quakes,
    count(*) FILTER (magnitude >= 5) AS num_strong_quakes
FROM (
    SELECT 'main' AS topic, * FROM accepted
    UNION ALL
    SELECT unnest(['main', 'mirror']), * FROM early
)
GROUP BY topic, region_year
