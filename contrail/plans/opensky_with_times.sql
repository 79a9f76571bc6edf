-- Eligible sensor-feed rows (each raw row once) with parsed UTC times and file tag.
SELECT
    origin, destination, typecode, icao24, source_file,
    CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS firstseen,
    CASE WHEN regexp_full_match(trim(lastseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(lastseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS lastseen,
    regexp_extract(source_file, 'flightlist_(\d{8}_\d{8})', 1) AS filename
FROM opensky_flights
WHERE starts_with(origin, 'EH')
  AND origin NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
  AND origin <> destination
  AND substr(destination, 1, 2) IN (SELECT ICAO FROM region_prefixes)
  AND typecode IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
