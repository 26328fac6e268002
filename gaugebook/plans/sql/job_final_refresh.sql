-- All stored actuals and forecasts in one shape.
WITH observations AS (FROM raw_daily), forecasts AS (FROM forecast_daily)
FROM (${shared/final})
