SELECT id, region, mag_number AS mag, lag(id) OVER in_time AS previous_id,
    event_time_millis - lag(event_time_millis) OVER in_time AS gap_millis,
    place_no - lag(place_no) OVER in_time - 1 AS num_between
FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY event_time_millis, id) AS place_no
    FROM timed
)
WHERE mag_number >= 5
WINDOW in_time AS (PARTITION BY region ORDER BY place_no)
