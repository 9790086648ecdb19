SELECT * FROM speed_view
