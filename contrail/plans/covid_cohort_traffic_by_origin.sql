SELECT origin, CAST(year(firstseen) AS INTEGER) AS year, is_during_covid,
       count(*) AS flights, count(DISTINCT destination) AS destinations
FROM clean_opensky_flights GROUP BY ALL
