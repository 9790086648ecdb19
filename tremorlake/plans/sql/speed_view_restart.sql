SELECT region_year, count(*) AS num_quakes, count(*) FILTER (magnitude >= 5) AS num_strong_quakes,
    count(*) FILTER (epoch_us(sent_at) < epoch_us(TIMESTAMP '2025-03-15')) AS num_quakes_at_stop
FROM messages
GROUP BY region_year
