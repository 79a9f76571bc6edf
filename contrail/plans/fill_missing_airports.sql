WITH positions AS (
    SELECT adep AS code, adep_latitude AS lat, adep_longitude AS lon FROM ectrl_flights
    UNION SELECT ades, ades_latitude, ades_longitude FROM ectrl_flights
), airports AS (
    SELECT * FROM positions WHERE code <> 'ZZZZ' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), seen AS (
    SELECT latitude_1 AS lat, longitude_1 AS lon FROM opensky_flights WHERE origin IS NULL
    UNION SELECT latitude_2, longitude_2 FROM opensky_flights WHERE destination IS NULL
), distances AS (
    SELECT s.lat, s.lon, a.code, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - s.lat) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - s.lon) / 2), 2)))) AS km
    FROM seen s CROSS JOIN airports a WHERE s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180
), near AS (
    SELECT lat, lon, code FROM distances WHERE km <= 20
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY round(km, 9), code) = 1
)
SELECT icao24, typecode, firstseen, lastseen, source_file, coalesce(origin, o.code) AS origin,
    coalesce(destination, d.code) AS destination, origin IS NULL AND o.code IS NOT NULL AS origin_filled,
    destination IS NULL AND d.code IS NOT NULL AS destination_filled
FROM opensky_flights f
LEFT JOIN near o ON o.lat = f.latitude_1 AND o.lon = f.longitude_1
LEFT JOIN near d ON d.lat = f.latitude_2 AND d.lon = f.longitude_2
