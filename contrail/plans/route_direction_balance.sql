WITH t AS (
    SELECT origin, destination, typecode,
           CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
                THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS fs
    FROM opensky_flights
), d AS (
    SELECT origin AS airport, destination AS partner, fs, true AS out FROM t
    WHERE starts_with(origin, 'EH')
      AND origin NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
      AND origin <> destination
      AND substr(destination, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND typecode IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
    UNION ALL
    SELECT destination, origin, fs, false FROM t
    WHERE starts_with(destination, 'EH')
      AND destination NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
      AND origin <> destination
      AND substr(origin, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND typecode IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
)
SELECT airport, partner, CAST(year(fs) AS INTEGER) AS year, CAST(month(fs) AS INTEGER) AS month,
       count(*) FILTER (WHERE out) AS flights_out, count(*) FILTER (WHERE NOT out) AS flights_in,
       count(*) FILTER (WHERE out) - count(*) FILTER (WHERE NOT out) AS balance
FROM d WHERE fs IS NOT NULL GROUP BY ALL
