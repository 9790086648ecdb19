UNPIVOT (
    SELECT region_year AS row_key,
        encode(region) AS "q:region",
        encode(year) AS "q:year",
        count(*)::BIT::BLOB AS "q:num_quakes",
        (sum(mag_number::DECIMAL(28, 6))::VARCHAR::DOUBLE / count(*))::BIT::BLOB AS "q:avg_mag",
        (max(mag_number) + 0)::BIT::BLOB AS "q:max_mag",
        (count(*) FILTER (mag_number >= 5))::BIT::BLOB AS "q:num_strong_quakes"
    FROM counted
    GROUP BY region_year, region, year
) ON COLUMNS(* EXCLUDE (row_key)) INTO NAME column_name VALUE value
