SELECT request_id, requests.region_year, count(sent_at) AS num_quakes,
    count(*) FILTER (magnitude >= 5) AS num_strong_quakes, max(sent_at) AS last_sent_at
FROM requests
LEFT JOIN records ON requests.region_year = records.region_year AND sent_at <= requested_at
GROUP BY ALL
