SELECT * FROM {{anomalies}} a
