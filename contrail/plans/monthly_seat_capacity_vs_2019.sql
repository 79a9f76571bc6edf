WITH seats AS (SELECT Code, max(Passengers) AS seats FROM aircraft_types GROUP BY Code),
m AS (
    SELECT c.origin, c.destination, CAST(year(c.firstseen) AS INTEGER) AS year,
           CAST(month(c.firstseen) AS INTEGER) AS month, CAST(sum(s.seats) AS BIGINT) AS seats
    FROM clean_opensky_flights c LEFT JOIN seats s ON c.typecode = s.Code
    WHERE c.firstseen IS NOT NULL
    GROUP BY ALL
)
SELECT a.origin, a.destination, a.year, a.month, a.seats, coalesce(b.seats, 0) AS seats_2019,
       CASE WHEN coalesce(b.seats, 0) <> 0 THEN CAST(a.seats AS DOUBLE) / b.seats END AS ratio
FROM m a
LEFT JOIN m b ON b.origin = a.origin AND b.destination = a.destination AND b.month = a.month AND b.year = 2019
WHERE a.year >= 2020
