WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ectrl_id ORDER BY source_file DESC) AS rn FROM ectrl_flights)
    WHERE rn = 1
), flown AS (
    SELECT ectrl_id, adep AS origin, ades AS destination, ac_registration,
           CASE WHEN regexp_full_match(actual_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actual_off_block_time, '%d-%m-%Y %H:%M:%S') END AS off_block,
           CASE WHEN regexp_full_match(actual_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actual_arrival_time, '%d-%m-%Y %H:%M:%S') END AS arrival
    FROM latest
    WHERE starts_with(adep, 'EH') AND adep NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
      AND adep <> ades AND substr(ades, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND ac_type IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
), sightings AS (
    SELECT registration,
        CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS seen
    FROM opensky_flights
), matched AS (
    SELECT DISTINCT ectrl_id FROM flown JOIN sightings ON registration = ac_registration AND seen BETWEEN off_block AND arrival
)
SELECT origin, destination, CAST(year(off_block) AS INTEGER) AS year, CAST(month(off_block) AS INTEGER) AS month,
       count(*) AS flown_flights, count(m.ectrl_id) AS seen_flights,
       CAST(count(m.ectrl_id) AS DOUBLE) / count(*) AS coverage
FROM flown LEFT JOIN matched m USING (ectrl_id)
WHERE ac_registration IS NOT NULL AND arrival IS NOT NULL
  AND off_block >= TIMESTAMP '2019-01-01' AND off_block < TIMESTAMP '2022-12-01'
GROUP BY ALL
