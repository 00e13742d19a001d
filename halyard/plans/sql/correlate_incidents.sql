SELECT * FROM {{correlated}} c
