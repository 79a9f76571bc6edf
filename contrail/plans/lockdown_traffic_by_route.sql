WITH n AS (
    SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
           lockdown_name <> '' AS inside, count(*) AS n
    FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
)
SELECT origin, destination,
       avg(n) FILTER (WHERE inside) AS avg_flights_per_month_lockdown,
       avg(n) FILTER (WHERE NOT inside) AS avg_flights_per_month_non_lockdown
FROM n GROUP BY origin, destination
HAVING count(*) FILTER (WHERE inside) > 0 AND count(*) FILTER (WHERE NOT inside) > 0
