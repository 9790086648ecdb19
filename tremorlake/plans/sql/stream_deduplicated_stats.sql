SELECT region_year, count(*) AS num_quakes, avg(magnitude) AS avg_mag, max(magnitude) AS max_mag,
    count(*) FILTER (magnitude >= 5) AS num_strong_quakes
FROM records
GROUP BY region_year
