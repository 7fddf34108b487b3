SELECT * FROM selected_neighborhoods
