SELECT * FROM bands
