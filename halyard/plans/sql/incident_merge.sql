SELECT * FROM {{incidents}} i
