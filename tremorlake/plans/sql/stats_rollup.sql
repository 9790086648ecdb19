SELECT ['region_year', 'region', 'year', 'total'][grouping(region, year) + 1] AS level,
    region, year, count(*) AS num_quakes, avg(mag_number) AS avg_mag, max(mag_number) AS max_mag,
    count(*) FILTER (mag_number >= 5) AS num_strong_quakes
FROM counted
GROUP BY CUBE (region, year)
HAVING count(*) > 0
