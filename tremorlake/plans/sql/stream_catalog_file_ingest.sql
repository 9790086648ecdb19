SELECT file_name, count(*) FILTER (is_counted) AS num_kept,
    count(*) FILTER (NOT is_counted) AS num_rejected, max(mag_number) FILTER (is_counted) AS max_mag
FROM download_rows
GROUP BY file_name
