SELECT * FROM BF
