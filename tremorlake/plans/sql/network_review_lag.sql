SELECT net, year, count(*) AS num_events, count(*) FILTER (status = 'reviewed') AS num_reviewed,
    median(lag) FILTER (lag >= 0) AS median_lag_days, max(lag) FILTER (lag >= 0) AS max_lag_days
FROM (SELECT *, (updated_millis - event_time_millis) / 86400000 AS lag FROM current_events)
WHERE net <> '' AND event_time_millis IS NOT NULL
GROUP BY ALL
