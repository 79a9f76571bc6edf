WITH o AS (
    SELECT coalesce(starts_with(origin, 'EH'), false) AS r1,
           coalesce(origin NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW'), false) AS r2,
           coalesce(substr(destination, 1, 2) IN (SELECT ICAO FROM region_prefixes), false) AS r3,
           coalesce(origin <> destination, false) AS r4,
           coalesce(typecode IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20), false) AS r5
    FROM opensky_flights
), e AS (
    SELECT coalesce(starts_with(adep, 'EH'), false) AS r1,
           coalesce(adep NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW'), false) AS r2,
           coalesce(substr(ades, 1, 2) IN (SELECT ICAO FROM region_prefixes), false) AS r3,
           coalesce(adep <> ades, false) AS r4,
           coalesce(ac_type IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20), false) AS r5
    FROM ectrl_flights
), s AS (
    SELECT 'opensky' AS feed, count(*) AS s0, count(*) FILTER (WHERE r1) AS s1, count(*) FILTER (WHERE r1 AND r2) AS s2,
           count(*) FILTER (WHERE r1 AND r2 AND r3) AS s3, count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) AS s4,
           count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5) AS s5
    FROM o
    UNION ALL
    SELECT 'eurocontrol', count(*), count(*) FILTER (WHERE r1), count(*) FILTER (WHERE r1 AND r2),
           count(*) FILTER (WHERE r1 AND r2 AND r3), count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4),
           count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5)
    FROM e
)
SELECT feed, 0 AS step, 'raw' AS rule, s0 AS rows FROM s
UNION ALL SELECT feed, 1, 'origin_prefix', s1 FROM s
UNION ALL SELECT feed, 2, 'exclude_origins', s2 FROM s
UNION ALL SELECT feed, 3, 'destination_region', s3 FROM s
UNION ALL SELECT feed, 4, 'different_airports', s4 FROM s
UNION ALL SELECT feed, 5, 'passenger_aircraft', s5 FROM s
