SELECT region_year,
    CASE WHEN stored.region_year IS NULL THEN 'missing'
        WHEN fresh.region_year IS NULL THEN 'stale'
        WHEN stored.num_quakes = fresh.num_quakes
            AND stored.num_strong_quakes = fresh.num_strong_quakes THEN 'same'
        ELSE 'changed'
    END AS status,
    stored.num_quakes AS stored_quakes, fresh.num_quakes AS fresh_quakes,
    stored.num_strong_quakes AS stored_strong, fresh.num_strong_quakes AS fresh_strong
FROM batch_store AS stored FULL JOIN batch_view AS fresh USING (region_year)
