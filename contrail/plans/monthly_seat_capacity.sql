WITH seats AS (SELECT Code, max(Passengers) AS seats FROM aircraft_types GROUP BY Code)
SELECT c.origin, c.destination, CAST(year(c.firstseen) AS INTEGER) AS year, CAST(month(c.firstseen) AS INTEGER) AS month,
       count(*) AS flights, CAST(sum(s.seats) AS BIGINT) AS seats
FROM clean_opensky_flights c LEFT JOIN seats s ON c.typecode = s.Code
WHERE c.firstseen IS NOT NULL
GROUP BY ALL
