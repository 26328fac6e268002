-- The best split of each long series' anomalies.
WITH splits AS (
    SELECT location_name, weather_date AS shift_date, count(*) OVER earlier AS m, count(*) OVER later AS n,
        avg(anomaly) OVER later - avg(anomaly) OVER earlier AS shift
    FROM (${temperature_anomalies})
    WINDOW earlier AS (
        PARTITION BY location_name ORDER BY weather_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
        later AS (PARTITION BY location_name ORDER BY weather_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT location_name, shift_date, shift, abs(shift) * sqrt(m * n / (m + n)) AS score
    FROM splits WHERE m >= 90 AND n >= 90 AND m + n >= 730
    QUALIFY score >= max(score) OVER (PARTITION BY location_name) - 1e-9
)
FROM best QUALIFY shift_date = min(shift_date) OVER (PARTITION BY location_name)
