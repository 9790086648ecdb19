SELECT region_year,
    if(contains(region_year, '_'), regexp_extract(region_year, '(?s)^(.*)_', 1), NULL) AS region,
    if(contains(region_year, '_'), regexp_extract(region_year, '([^_]*)$', 1), NULL) AS year,
    num_quakes, num_strong_quakes
FROM speed_store
