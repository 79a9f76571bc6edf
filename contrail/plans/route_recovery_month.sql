WITH n AS (
    SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
           count(*) AS flights
    FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
), m AS (
    SELECT a.origin, a.destination, a.year, a.month, a.flights, b.flights AS flights_2019
    FROM n a JOIN n b ON b.origin = a.origin AND b.destination = a.destination AND b.month = a.month AND b.year = 2019
    WHERE make_date(a.year, a.month, 1) >= DATE '2022-06-01' AND a.flights >= b.flights * 0.9
)
SELECT origin, destination, printf('%04d-%02d', year, month) AS recovery_month, flights, flights_2019
FROM (SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY year, month) AS rn FROM m)
WHERE rn = 1
