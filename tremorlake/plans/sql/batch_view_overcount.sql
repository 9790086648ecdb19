SELECT region, year, num_quakes AS num_rows, count(id) AS num_events,
    count(*) FILTER (type = 'earthquake') AS num_earthquakes,
    num_quakes - num_earthquakes AS overcount
FROM batch_view
LEFT JOIN (SELECT * FROM current_events WHERE is_counted) USING (region, year)
GROUP BY region, year, num_quakes
