SELECT * FROM repeat_pairs WHERE value_1 < 10000 AND value_2 < 10000
