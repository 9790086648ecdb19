SELECT * EXCLUDE (region_year) FROM batch_view
