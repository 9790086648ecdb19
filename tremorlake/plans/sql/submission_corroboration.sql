SELECT submission_id, region_year, magnitude, count(mag_number) AS num_catalog,
    count(*) FILTER (
        abs(TRY_CAST(mag AS DECIMAL(36, 20)) - TRY_CAST(magnitude_text AS DECIMAL(36, 20))) <= 0.1
    ) AS num_similar,
    magnitude > max(mag_number) AS exceeds_catalog
FROM accepted LEFT JOIN counted USING (region_year)
GROUP BY submission_id, region_year, magnitude
