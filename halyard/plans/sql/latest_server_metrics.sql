SELECT * FROM {{latest_samples}} l
