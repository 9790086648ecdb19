SELECT region, month, count(*) AS num_quakes, sum(joules) AS energy_joules,
    sum(sum(joules)) OVER (PARTITION BY region ORDER BY month) AS cumulative_joules,
    max(joules) / sum(joules) AS largest_share
FROM (SELECT region, event_time[:7] AS month, pow(10, 1.5 * mag_number + 4.8) AS joules FROM timed)
GROUP BY region, month
