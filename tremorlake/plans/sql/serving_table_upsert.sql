SELECT * FROM batch_view
UNION ALL
SELECT * FROM batch_store ANTI JOIN batch_view USING (region_year)
