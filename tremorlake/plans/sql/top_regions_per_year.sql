SELECT year,
    (row_number() OVER (
        PARTITION BY year ORDER BY num_strong_quakes DESC, num_quakes DESC, region
    ))::INTEGER AS position,
    region, num_strong_quakes, num_quakes,
    num_strong_quakes / sum(num_strong_quakes) OVER (PARTITION BY year) AS strong_share
FROM batch_view
WHERE num_strong_quakes > 0
QUALIFY position <= 10
