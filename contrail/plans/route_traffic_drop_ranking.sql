WITH r AS (
    SELECT origin, destination,
           count(*) FILTER (WHERE firstseen >= TIMESTAMP '2019-01-01 00:00:00' AND firstseen < TIMESTAMP '2020-01-17 00:00:00') AS flights_before,
           count(*) FILTER (WHERE is_during_covid) AS flights_covid
    FROM clean_opensky_flights GROUP BY origin, destination
), rates AS (
    SELECT origin, destination, flights_before, flights_covid,
           CAST(flights_before AS DOUBLE) / 381 AS rate_before,
           CAST(flights_covid AS DOUBLE) / 865 AS rate_covid
    FROM r WHERE flights_before > 0
)
SELECT origin, destination, flights_before, flights_covid, rate_before, rate_covid,
       1 - rate_covid / rate_before AS "drop",
       CAST(row_number() OVER (ORDER BY 1 - rate_covid / rate_before DESC, origin, destination) AS INTEGER) AS rank
FROM rates
