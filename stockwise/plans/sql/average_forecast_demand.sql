SELECT * FROM AVGF
