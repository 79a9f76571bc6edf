WITH rows AS (
    SELECT adep AS origin, ades AS destination, actual_distance_flown_nm AS flown,
           CASE WHEN regexp_full_match(actual_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actual_off_block_time, '%d-%m-%Y %H:%M:%S') END AS departure,
           6371 / 1.852 * acos(least(1, greatest(-1,
               sin(radians(adep_latitude)) * sin(radians(ades_latitude)) + cos(radians(adep_latitude))
               * cos(radians(ades_latitude)) * cos(radians(ades_longitude - adep_longitude))))) AS direct
    FROM ectrl_flights
    WHERE starts_with(adep, 'EH') AND adep NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV', 'EHLW', 'EHWO', 'EHOW')
      AND adep <> ades AND substr(ades, 1, 2) IN (SELECT ICAO FROM region_prefixes)
      AND ac_type IN (SELECT Code FROM aircraft_types WHERE Passengers >= 20)
      AND isfinite(actual_distance_flown_nm) AND isfinite(adep_latitude) AND isfinite(adep_longitude)
      AND isfinite(ades_latitude) AND isfinite(ades_longitude)
)
SELECT origin, destination, CAST(year(departure) AS INTEGER) AS year,
       coalesce(departure >= TIMESTAMP '2020-01-17' AND departure <= TIMESTAMP '2022-05-30', false) AS is_during_covid,
       count(*) AS flights, avg(flown) AS avg_flown_nm, avg(direct) AS avg_direct_nm,
       CASE WHEN avg(direct) <> 0 THEN avg(flown) / avg(direct) END AS detour_ratio
FROM rows GROUP BY ALL
