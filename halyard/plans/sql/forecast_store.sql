SELECT * FROM {{forecast_store}} f
