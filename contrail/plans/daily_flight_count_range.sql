WITH per_day AS (
    SELECT origin, destination, CAST(firstseen AS DATE) AS day, count(*) AS n
    FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
)
SELECT origin, destination, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       min(n) AS min_numflights, max(n) AS max_numflights
FROM per_day GROUP BY ALL
