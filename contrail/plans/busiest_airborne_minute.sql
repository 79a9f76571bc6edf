WITH flights AS (
    SELECT DISTINCT icao24,
        CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS firstseen,
        CASE WHEN regexp_full_match(trim(lastseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
         THEN try_strptime(substr(trim(lastseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS lastseen
    FROM opensky_flights
), minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', firstseen), date_trunc('minute', lastseen), INTERVAL 1 MINUTE)) AS minute
    FROM flights WHERE firstseen <= lastseen AND epoch(lastseen) - epoch(firstseen) < 64800
), aloft AS (
    SELECT minute, count(*) AS flights FROM minutes GROUP BY minute
)
SELECT CAST(minute AS DATE) AS day, minute AS busiest_minute, flights FROM aloft
QUALIFY row_number() OVER (PARTITION BY CAST(minute AS DATE) ORDER BY flights DESC, minute) = 1
