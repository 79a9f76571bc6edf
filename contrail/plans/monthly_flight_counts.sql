SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       count(*) AS count
FROM clean_opensky_flights
WHERE origin IN ('EHAM', 'EHEH', 'EHRD')
GROUP BY ALL
