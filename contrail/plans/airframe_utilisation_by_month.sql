SELECT origin, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       count(*) AS flights, count(DISTINCT icao24) AS airframes,
       CAST(count(*) AS DOUBLE) / count(DISTINCT icao24) AS flights_per_airframe
FROM opensky_with_times WHERE firstseen IS NOT NULL GROUP BY ALL
