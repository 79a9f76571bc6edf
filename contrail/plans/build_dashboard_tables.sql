SELECT origin, destination, typecode, CAST(firstseen AS DATE) AS day,
    coalesce(firstseen BETWEEN TIMESTAMP '2020-01-17' AND TIMESTAMP '2022-05-30', false) AS during_covid,
    EXISTS (SELECT 1 FROM lockdown_periods_parsed p WHERE f.firstseen BETWEEN p.start_ts AND p.end_ts) AS during_lockdown,
    count(*) AS flights, count(epoch(lastseen) - epoch(firstseen)) AS timed_flights,
    CAST(sum(epoch(lastseen) - epoch(firstseen)) AS BIGINT) AS total_duration
FROM opensky_with_times f
GROUP BY ALL
