SELECT * FROM admission WHERE lower(rtrim(discharge_type, ' ')) IN ('recover', 'dead')
