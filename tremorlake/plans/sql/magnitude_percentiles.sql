SELECT region, year, count(*) AS num_quakes, min(mag_number) AS min_mag,
    quantile_cont(mag_number, 0.5) AS median_mag, quantile_cont(mag_number, 0.9) AS p90_mag,
    quantile_cont(mag_number, 0.99) AS p99_mag, max(mag_number) AS max_mag
FROM counted
GROUP BY ALL
