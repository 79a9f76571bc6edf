WITH flights AS (
    SELECT DISTINCT icao24, origin, destination, typecode,
        CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS firstseen,
        CASE WHEN regexp_full_match(trim(lastseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(lastseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS lastseen
    FROM fleet_flights
), pairs AS (
    SELECT *, lag(firstseen) OVER w AS in_first, lag(lastseen) OVER w AS in_last, lag(destination) OVER w AS landed
    FROM flights WHERE firstseen IS NOT NULL
    WINDOW w AS (PARTITION BY icao24 ORDER BY firstseen, lastseen NULLS FIRST, origin NULLS FIRST,
                 destination NULLS FIRST, typecode NULLS FIRST)
)
SELECT origin AS airport, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       count(*) AS turnarounds, median(CAST(epoch(firstseen) - epoch(in_last) AS DOUBLE)) AS median_ground_seconds
FROM pairs
WHERE landed = origin AND in_first <= in_last AND in_last <= firstseen AND starts_with(origin, 'EH')
  AND origin NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
  AND typecode IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
GROUP BY ALL
