SELECT * EXCLUDE (region_year) FROM batch_view ORDER BY num_quakes DESC, region, year LIMIT 20
