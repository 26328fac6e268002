-- Highs more than ten degrees from their cell's median of the day.
SELECT *, count(*) OVER cell AS cell_readings, quantile_disc(temp_max, 0.5) OVER cell AS cell_median
FROM (
    SELECT DISTINCT location_name, latitude, longitude, weather_date, temp_max
    FROM raw_daily WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(temp_max)
)
WINDOW cell AS (PARTITION BY floor(latitude), floor(longitude), weather_date)
QUALIFY cell_readings >= 3 AND abs(temp_max - cell_median) > 10
