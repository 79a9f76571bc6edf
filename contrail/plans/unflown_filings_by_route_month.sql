WITH r AS (
    SELECT f.adep AS origin, f.ades AS destination,
           CASE WHEN regexp_full_match(f.filed_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(f.filed_off_block_time, '%d-%m-%Y %H:%M:%S') END AS fob,
           f.actual_off_block_time IS NULL AND f.actual_arrival_time IS NULL AS unflown
    FROM ectrl_flights f
    WHERE starts_with(f.adep, 'EH')
      AND f.adep NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
      AND f.adep <> f.ades
      AND substr(f.ades, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND f.ac_type IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
)
SELECT origin, destination, CAST(year(fob) AS INTEGER) AS year, CAST(month(fob) AS INTEGER) AS month,
       count(*) AS filed, count(*) FILTER (WHERE unflown) AS unflown,
       CAST(count(*) FILTER (WHERE unflown) AS DOUBLE) / count(*) AS unflown_share
FROM r WHERE fob IS NOT NULL GROUP BY ALL
