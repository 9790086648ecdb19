SELECT partition_id, msg_offset, region_year, magnitude, max_mag AS stored_max
FROM records JOIN batch_store USING (region_year)
WHERE magnitude > max_mag
