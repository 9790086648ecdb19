SELECT region_year,
    coalesce(num_quakes, 0) AS stored_quakes, coalesce(quakes, 0) AS replayed_quakes,
    coalesce(num_strong_quakes, 0) AS stored_strong, coalesce(strong, 0) AS replayed_strong,
    stored_quakes - replayed_quakes AS excess_quakes
FROM speed_store
FULL JOIN (
    SELECT region_year, count(*) AS quakes, count(*) FILTER (magnitude >= 5) AS strong
    FROM records
    GROUP BY region_year
) USING (region_year)
WHERE stored_quakes <> replayed_quakes OR stored_strong <> replayed_strong
