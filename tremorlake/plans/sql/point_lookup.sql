SELECT store AS view_name, region_year, num_quakes, avg_mag, max_mag, num_strong_quakes
FROM stores
WHERE region_year = 'Velmora_2019'
