WITH days AS (
    SELECT region, event_time[:10] AS day, count(*) AS num_quakes, max(mag_number) AS max_mag
    FROM timed
    GROUP BY ALL
)
SELECT days.region, days.day, days.num_quakes,
    coalesce(sum(earlier.num_quakes), 0)::BIGINT AS prior_quakes, days.max_mag
FROM days
LEFT JOIN days AS earlier
    ON days.region = earlier.region AND days.day::DATE - earlier.day::DATE BETWEEN 1 AND 30
WHERE days.num_quakes >= 3
GROUP BY ALL
HAVING 6 * days.num_quakes >= prior_quakes
