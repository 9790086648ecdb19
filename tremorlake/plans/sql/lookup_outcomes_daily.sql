SELECT make_timestamp(epoch_us(logged.requested_at))::DATE AS day,
    CASE WHEN requests.request_id IS NULL THEN 'rejected'
        WHEN b.region_year IS NOT NULL AND s.region_year IS NOT NULL THEN 'both'
        WHEN b.region_year IS NOT NULL THEN 'batch_only'
        WHEN s.region_year IS NOT NULL THEN 'speed_only'
        ELSE 'miss'
    END AS outcome,
    count(*) AS num_requests, count(DISTINCT requests.region_year) AS num_keys,
    count(DISTINCT logged.visitor_id) AS num_visitors
FROM lookup_requests AS logged
LEFT JOIN requests ON logged.request_id = requests.request_id
LEFT JOIN batch_store AS b ON requests.region_year = b.region_year
LEFT JOIN speed_store AS s ON requests.region_year = s.region_year
GROUP BY 1, 2
