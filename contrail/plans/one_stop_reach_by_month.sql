WITH timed AS (
    SELECT origin, destination,
        CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS firstseen
    FROM opensky_flights
    WHERE origin <> destination AND substr(destination, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND typecode IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
), legs AS (
    SELECT DISTINCT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month
    FROM timed WHERE firstseen IS NOT NULL
), direct AS (
    SELECT * FROM legs WHERE starts_with(origin, 'EH')
      AND origin NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
), further AS (
    SELECT d.origin, d.year, d.month, o.destination
    FROM direct d JOIN legs o ON o.origin = d.destination AND o.year = d.year AND o.month = d.month
    WHERE o.destination <> d.origin
    EXCEPT SELECT origin, year, month, destination FROM direct
)
SELECT d.origin, d.year, d.month, count(*) AS direct_airports,
       (SELECT count(*) FROM further f WHERE f.origin = d.origin AND f.year = d.year AND f.month = d.month) AS one_stop_airports
FROM direct d GROUP BY d.origin, d.year, d.month
