SELECT * FROM labs_all WHERE nclp = 17339 AND unit IN ('ml/s/spt', 'ml/s/1,73 m2')
