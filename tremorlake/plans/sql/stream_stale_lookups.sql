SELECT request_id, region_year, count(*) AS num_pending,
    count(*) FILTER (magnitude >= 5) AS num_pending_strong
FROM requests JOIN records USING (region_year)
WHERE epoch_us(requested_at) - epoch_us(sent_at) BETWEEN 0 AND 10000000
GROUP BY ALL
