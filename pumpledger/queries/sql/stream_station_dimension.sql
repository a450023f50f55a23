SELECT * FROM station_dimension
