SELECT id, (row_number() OVER in_time)::INTEGER AS version_no, updated AS valid_from,
    lead(updated) OVER in_time AS valid_to, mag_number AS mag,
    lag(mag_number) OVER in_time AS previous_mag, place, status
FROM (
    SELECT * FROM catalog_rows
    WHERE id <> '' AND updated <> '' AND event_time IS DISTINCT FROM 'time'
    QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY version DESC) = 1
)
WINDOW in_time AS (PARTITION BY id ORDER BY updated)
