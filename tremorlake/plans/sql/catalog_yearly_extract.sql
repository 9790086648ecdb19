SELECT year, nullif(COLUMNS(* EXCLUDE (year)), '')
FROM (
    SELECT year, event_time, latitude, longitude, depth, mag, magtype, nst, gap, dmin, rms, net, id,
        updated, place, type, horizontalerror, deptherror, magerror, magnst, status,
        locationsource, magsource
    FROM catalog_rows
    WHERE year BETWEEN '2015' AND '2024' AND mag_number >= 3
)
