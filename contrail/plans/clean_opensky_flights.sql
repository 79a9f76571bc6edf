SELECT
    r.origin, r.destination,
    CAST(epoch(r.lastseen) AS BIGINT) - CAST(epoch(r.firstseen) AS BIGINT) AS time_difference,
    r.typecode, r.firstseen, r.filename,
    coalesce(r.firstseen >= TIMESTAMP '2020-01-17 00:00:00' AND r.firstseen <= TIMESTAMP '2022-05-30 00:00:00', false) AS is_during_covid,
    coalesce(p.lockdown_name, '') AS lockdown_name
FROM opensky_with_times r
LEFT JOIN lockdown_periods_parsed p ON r.firstseen >= p.start_ts AND r.firstseen <= p.end_ts
