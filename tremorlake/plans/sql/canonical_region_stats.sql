SELECT coalesce(canonical_name, counted.region) AS region, year, count(*) AS num_quakes,
    avg(mag_number) AS avg_mag, max(mag_number) AS max_mag,
    count(*) FILTER (mag_number >= 5) AS num_strong_quakes,
    count(DISTINCT counted.region) AS num_spellings
FROM counted LEFT JOIN resolved_aliases ON counted.region = alias_name
GROUP BY 1, 2
