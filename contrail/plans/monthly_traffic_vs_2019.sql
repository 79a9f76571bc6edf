WITH n AS (
    SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
           count(*) AS flights
    FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
)
SELECT a.origin, a.destination, a.year, a.month, a.flights,
       coalesce(b.flights, 0) AS flights_2019,
       CASE WHEN coalesce(b.flights, 0) <> 0 THEN CAST(a.flights AS DOUBLE) / b.flights END AS ratio
FROM n a
LEFT JOIN n b ON b.origin = a.origin AND b.destination = a.destination AND b.month = a.month AND b.year = 2019
WHERE a.year >= 2020
