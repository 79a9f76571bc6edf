-- Distinct airframes per route and month, over eligible raw rows each counted once.
SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       CAST(count(DISTINCT icao24) AS DOUBLE) AS aircraft_estimate
FROM opensky_with_times WHERE firstseen IS NOT NULL GROUP BY ALL
