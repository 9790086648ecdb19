WITH latest AS (
    SELECT *, file_name IS NOT NULL AS is_download
    FROM raw_rows
    WHERE id <> '' AND event_time IS DISTINCT FROM 'time'
    QUALIFY row_number() OVER (PARTITION BY id, is_download ORDER BY version DESC) = 1
)
SELECT id, updated, event_time, mag, magtype, place, status,
    CASE WHEN NOT is_download THEN 'kept'
        WHEN count(*) OVER (PARTITION BY id) = 1 THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM latest
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, is_download) = 1
