SELECT region_year AS row_key, 'q:num_quakes' AS column_name, num_quakes::BIT::BLOB AS value
FROM speed_view
UNION ALL
SELECT region_year, 'q:num_strong_quakes', num_strong_quakes::BIT::BLOB
FROM speed_view
WHERE num_strong_quakes > 0
