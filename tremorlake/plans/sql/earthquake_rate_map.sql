WITH distances AS (
    SELECT id, mag, lat_cell, lon_cell, radians((lat_cell + 0.5) / 2) AS center,
        2 * 6371 * asin(least(1, sqrt(
            sin((center - radians(lat)) / 2) ^ 2
            + cos(radians(lat)) * cos(center) * sin(radians((lon_cell + 0.5) / 2 - lon) / 2) ^ 2
        ))) AS km
    FROM (SELECT *, floor(2 * lat)::INTEGER + unnest(range(-3, 4)) AS lat_cell FROM located),
        range(-360, 360) AS grid(lon_cell)
    WHERE year(epoch_ms(millis)) BETWEEN 2015 AND 2024 AND lat_cell BETWEEN -180 AND 179
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY id) AS share
    FROM (SELECT *, exp(-((km / 50) ^ 2)) * cos(center) AS weight FROM distances WHERE km <= 150)
)
SELECT lat_cell::INTEGER AS lat_cell, lon_cell::INTEGER AS lon_cell, sum(share) / 10 AS yearly_rate,
    coalesce(sum(share) FILTER (mag >= 5), 0) / 10 AS strong_rate
FROM shares
GROUP BY ALL
