SELECT * FROM main_rows
