SELECT * FROM E
