WITH typed AS (
    SELECT event_time, magtype, net, id, updated, place, type, status, locationsource, magsource,
        CASE WHEN regexp_full_match(
                COLUMNS('^(l.*itude|depth|mag|gap|dmin|rms|.*error)$'),
                '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AND isfinite(TRY_CAST(COLUMNS('^(l.*itude|depth|mag|gap|dmin|rms|.*error)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('^(l.*itude|depth|mag|gap|dmin|rms|.*error)$') AS DOUBLE)
        END AS '\1',
        CASE WHEN regexp_full_match(COLUMNS('^(nst|magnst)$'), '[[:space:]]*[+-]?\d+[[:space:]]*')
            THEN TRY_CAST(COLUMNS('^(nst|magnst)$') AS INTEGER)
        END AS '\1'
    FROM download
    WHERE event_time <> 'time'
)
SELECT event_time, latitude, longitude, depth, mag, magtype, nst, gap, dmin, rms, net, id, updated,
    place, type, horizontalerror, deptherror, magerror, magnst, status, locationsource, magsource
FROM typed
