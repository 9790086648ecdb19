SELECT *
FROM quake_submissions
QUALIFY visitor_id IS NULL OR coalesce(
    epoch_us(received_at) - epoch_us(lag(received_at) OVER (
        PARTITION BY visitor_id, region, year, magnitude ORDER BY received_at, submission_id
    )) > 10000000, true)
