SELECT CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       count(*) FILTER (WHERE origin = 'EHAM') AS hub_flights, count(*) AS all_flights,
       CAST(count(*) FILTER (WHERE origin = 'EHAM') AS DOUBLE) / count(*) AS hub_share
FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
