-- Eligible filed/flown rows with parsed UTC times, delays in whole seconds and raw attributes.
WITH t AS (
    SELECT adep AS origin, ades AS destination, ac_type AS typecode, source_file,
           statfor_market_segment, ac_operator,
           CASE WHEN regexp_full_match(filed_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(filed_off_block_time, '%d-%m-%Y %H:%M:%S') END AS fob,
           CASE WHEN regexp_full_match(filed_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(filed_arrival_time, '%d-%m-%Y %H:%M:%S') END AS fa,
           CASE WHEN regexp_full_match(actual_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actual_off_block_time, '%d-%m-%Y %H:%M:%S') END AS aob,
           CASE WHEN regexp_full_match(actual_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actual_arrival_time, '%d-%m-%Y %H:%M:%S') END AS aa
    FROM ectrl_flights
    WHERE starts_with(adep, 'EH')
      AND adep NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
      AND adep <> ades
      AND substr(ades, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND ac_type IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
)
SELECT origin, destination, typecode, statfor_market_segment, ac_operator,
       CAST(epoch(fa) AS BIGINT) - CAST(epoch(fob) AS BIGINT) AS filed_time_difference,
       aob AS actual_departure, aa AS actual_arrival,
       regexp_extract(source_file, 'Flights_(\d{4}_\d{2})', 1) AS filename,
       coalesce(aob >= TIMESTAMP '2020-01-17 00:00:00' AND aob <= TIMESTAMP '2022-05-30 00:00:00', false) AS is_during_covid,
       CAST(epoch(aob) AS BIGINT) - CAST(epoch(fob) AS BIGINT) AS delay_departure,
       CAST(epoch(aa) AS BIGINT) - CAST(epoch(fa) AS BIGINT) AS delay_arrival
FROM t
