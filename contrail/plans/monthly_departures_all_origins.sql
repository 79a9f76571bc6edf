SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       count(*) AS flights
FROM clean_opensky_flights
GROUP BY ALL
