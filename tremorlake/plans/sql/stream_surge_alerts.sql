SELECT to_timestamp(slot * 300) AS window_start, region, count(*) AS num_messages,
    avg(magnitude) AS avg_mag
FROM (SELECT *, floor(epoch(sent_at) / 300) - unnest([0, 1]) AS slot FROM messages)
GROUP BY ALL
HAVING count(*) >= 20
