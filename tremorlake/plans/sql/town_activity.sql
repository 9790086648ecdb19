SELECT region, trim(parts.town, ' ') AS town, count(*) AS num_quakes,
    count(*) FILTER (parts.km::DOUBLE <= 25) AS num_within_25km,
    min(parts.km::DOUBLE) AS nearest_km, max(mag_number) AS max_mag
FROM (
    SELECT *, regexp_extract(place, '^(\d+) ?km [NESW]{1,3} of ([^,]*),', ['km', 'town']) AS parts
    FROM counted
)
WHERE trim(parts.town, ' ') <> ''
GROUP BY ALL
