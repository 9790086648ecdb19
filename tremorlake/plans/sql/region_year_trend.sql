WITH series AS (
    SELECT region, year, coalesce(num_quakes, 0) AS num_quakes
    FROM (
        SELECT DISTINCT region, unnest(range(2015, 2025))::VARCHAR AS year
        FROM batch_view
        WHERE batch_view.year BETWEEN '2015' AND '2024'
    )
    LEFT JOIN batch_view USING (region, year)
)
SELECT *,
    num_quakes - lag(num_quakes) OVER in_time AS change,
    change / nullif(lag(num_quakes) OVER in_time, 0) AS change_ratio,
    if(year >= '2017', avg(num_quakes) OVER (in_time ROWS 2 PRECEDING), NULL) AS three_year_mean,
    (sum(num_quakes) OVER in_time)::BIGINT AS running_total
FROM series
WINDOW in_time AS (PARTITION BY region ORDER BY year)
