WITH codes AS (SELECT DISTINCT Code FROM aircraft_types),
seen AS (
    SELECT 'opensky' AS feed, typecode, count(*) AS rows FROM opensky_flights WHERE typecode IS NOT NULL GROUP BY typecode
    UNION ALL
    SELECT 'eurocontrol', ac_type, count(*) FROM ectrl_flights WHERE ac_type IS NOT NULL GROUP BY ac_type
)
SELECT feed, typecode, rows, upper(trim(typecode)) IN (SELECT Code FROM codes) AS near_match
FROM seen WHERE typecode NOT IN (SELECT Code FROM codes)
