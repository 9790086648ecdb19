WITH RECURSIVE busy AS (
    SELECT least(floor(2 * lat), 179)::INTEGER AS lat_cell,
        if(lon = 180, -360, floor(2 * lon))::INTEGER AS lon_cell, count(*) AS num_quakes
    FROM located
    GROUP BY 1, 2
    QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
), touching AS (
    SELECT [a.lat_cell, a.lon_cell] AS cell, [b.lat_cell, b.lon_cell] AS other
    FROM busy AS a JOIN busy AS b
        ON b.lat_cell BETWEEN a.lat_cell - 1 AND a.lat_cell + 1
        AND abs(a.lon_cell - b.lon_cell) IN (0, 1, 719)
), reached AS (
    SELECT cell, other FROM touching
    UNION
    SELECT reached.cell, touching.other FROM reached JOIN touching ON reached.other = touching.cell
)
SELECT lat_cell, lon_cell, num_quakes, zone[1] AS zone_lat_cell, zone[2] AS zone_lon_cell,
    (sum(num_quakes) OVER (PARTITION BY zone))::BIGINT AS zone_quakes
FROM busy JOIN (SELECT cell, min(other) AS zone FROM reached GROUP BY cell)
    ON cell = [lat_cell, lon_cell]
