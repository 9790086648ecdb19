SELECT region, year,
    (row_number() OVER (
        PARTITION BY region, year ORDER BY mag_number DESC, event_time, id
    ))::INTEGER AS position,
    id, event_time, mag_number AS mag, place
FROM current_events
WHERE is_counted
QUALIFY position <= 3
