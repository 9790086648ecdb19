SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, region,
    count(*) AS num_quakes, count(*) FILTER (magnitude >= 5) AS num_strong_quakes,
    max(magnitude) AS max_mag
FROM messages
GROUP BY ALL
