SELECT * FROM RD
