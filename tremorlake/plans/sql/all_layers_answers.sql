SELECT request_id, region_year,
    coalesce(batch_view.num_quakes, 0) + coalesce(forms.num_quakes, 0) AS num_quakes,
    avg_mag, max_mag,
    coalesce(num_strong_quakes, 0) + coalesce(forms.num_strong, 0) AS num_strong_quakes
FROM requests
LEFT JOIN batch_view USING (region_year)
LEFT JOIN (
    SELECT region_year, count(*) AS num_quakes, count(*) FILTER (magnitude >= 5) AS num_strong
    FROM accepted
    GROUP BY region_year
) AS forms USING (region_year)
