WITH gaps AS (
    SELECT *,
        epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY region ORDER BY sent_at))
            AS gap
    FROM messages
), bursts AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY region ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT region, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS num_messages, avg(magnitude) AS avg_mag, max(magnitude) AS max_mag
FROM bursts
GROUP BY region, burst
