SELECT substr(destination, 1, 2) AS prefix, count(*) AS rows, count(DISTINCT destination) AS destinations
FROM opensky_flights
WHERE starts_with(origin, 'EH')
  AND origin NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
  AND destination IS NOT NULL
  AND substr(destination, 1, 2) NOT IN (SELECT ICAO FROM region_prefixes)
GROUP BY 1
