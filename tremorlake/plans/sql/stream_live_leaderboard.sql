SELECT (row_number() OVER (ORDER BY batch_quakes + speed_quakes DESC, region_year))::INTEGER
        AS position,
    region_year, batch_quakes + speed_quakes AS num_quakes, batch_quakes, speed_quakes
FROM (
    SELECT region_year, coalesce(b.num_quakes, 0) AS batch_quakes,
        coalesce(s.num_quakes, 0) AS speed_quakes
    FROM batch_store AS b FULL JOIN speed_view AS s USING (region_year)
)
QUALIFY position <= 20
