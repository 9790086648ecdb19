WITH rounded AS (
    SELECT region, round(mag::DECIMAL(30, 20), 1) AS mag FROM earthquakes WHERE region <> ''
), complete_from AS (
    SELECT region, mag AS mc FROM rounded GROUP BY region, mag
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, mag) = 1
)
SELECT region, count(*) AS num_quakes, mc::DOUBLE AS completeness_mag,
    count(*) FILTER (mag >= mc) AS num_complete,
    if(num_complete >= 50, log10(exp(1)) / (avg(mag) FILTER (mag >= mc) - mc + 0.05), NULL)
        AS b_value,
    b_value / sqrt(num_complete) AS b_error
FROM rounded JOIN complete_from USING (region)
GROUP BY region, mc
