SELECT origin, CAST(firstseen AS DATE) AS day, count(*) AS flights, count(DISTINCT destination) AS destinations
FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
