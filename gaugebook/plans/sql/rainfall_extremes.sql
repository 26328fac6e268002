-- Each location's wettest day, wettest five days and longest dry spell per year.
WITH days AS (
    SELECT *, year(weather_date)::INT AS year_no,
        CASE WHEN count(*) OVER five_days = 5 THEN sum(rain) OVER five_days END AS five_day_rain,
        weather_date - row_number() OVER (PARTITION BY location_name, rain < 1 ORDER BY weather_date)::INT AS run
    FROM (${shared/daily_rain})
    WINDOW five_days AS (PARTITION BY location_name ORDER BY weather_date RANGE INTERVAL 4 DAY PRECEDING)
)
SELECT location_name, year_no, count(*)::INT AS day_count, max(rain) AS max_1_day_mm,
    max(five_day_rain) AS max_5_day_mm,
    max(dry_days)::INT AS longest_dry_spell
FROM (SELECT *, count(*) FILTER (rain < 1) OVER (PARTITION BY location_name, year_no, run) AS dry_days FROM days)
GROUP BY ALL
