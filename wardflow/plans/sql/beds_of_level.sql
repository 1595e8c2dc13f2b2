SELECT * FROM bed WHERE care_level = 4
