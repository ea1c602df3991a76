SELECT * FROM scored
