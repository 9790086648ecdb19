SELECT region_year, region, year::VARCHAR AS year, count(*) AS num_quakes,
    count(*) FILTER (magnitude >= 5) AS num_strong_quakes
FROM accepted
GROUP BY ALL
