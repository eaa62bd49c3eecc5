SELECT * FROM S
