SELECT * FROM bed
