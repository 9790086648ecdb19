SELECT * EXCLUDE (file_name) FROM download
