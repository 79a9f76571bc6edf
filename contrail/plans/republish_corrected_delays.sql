WITH choices AS (
    SELECT DISTINCT 'before' AS edition, * FROM ectrl_flights WHERE NOT contains(source_file, '_resubmitted')
    QUALIFY rank() OVER (PARTITION BY ectrl_id ORDER BY source_file DESC) = 1
    UNION ALL
    SELECT DISTINCT 'after', * FROM ectrl_flights QUALIFY rank() OVER (PARTITION BY ectrl_id ORDER BY source_file DESC) = 1
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY ectrl_id, source_file) < 2 AS replaced FROM choices
), times AS (
    SELECT edition, replaced, ectrl_id, adep AS origin,
        CASE WHEN regexp_full_match(filed_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(filed_off_block_time, '%d-%m-%Y %H:%M:%S') END AS fob,
        CASE WHEN regexp_full_match(filed_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(filed_arrival_time, '%d-%m-%Y %H:%M:%S') END AS fa,
        CASE WHEN regexp_full_match(actual_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(actual_off_block_time, '%d-%m-%Y %H:%M:%S') END AS aob,
        CASE WHEN regexp_full_match(actual_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(actual_arrival_time, '%d-%m-%Y %H:%M:%S') END AS aa
    FROM compared
    WHERE starts_with(adep, 'EH')
      AND adep NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
      AND adep <> ades
      AND substr(ades, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND ac_type IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
)
SELECT origin, CAST(year(aob) AS INTEGER) AS year, CAST(month(aob) AS INTEGER) AS month,
    count(*) FILTER (edition = 'before') AS flights_before, count(*) FILTER (edition = 'after') AS flights_after,
    avg(epoch(aob) - epoch(fob)) FILTER (edition = 'before') AS avg_delay_departure_before,
    avg(epoch(aob) - epoch(fob)) FILTER (edition = 'after') AS avg_delay_departure_after,
    avg(epoch(aa) - epoch(fa)) FILTER (edition = 'before') AS avg_delay_arrival_before,
    avg(epoch(aa) - epoch(fa)) FILTER (edition = 'after') AS avg_delay_arrival_after,
    count(DISTINCT ectrl_id) FILTER (replaced) AS replaced_flights
FROM times WHERE aob IS NOT NULL
GROUP BY ALL
