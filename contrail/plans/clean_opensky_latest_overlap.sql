WITH winner AS (
    SELECT firstseen, lockdown_name
    FROM (
        SELECT t.firstseen, p.lockdown_name,
               row_number() OVER (PARTITION BY t.firstseen ORDER BY p.start_ts DESC, p.lockdown_name DESC) AS rn
        FROM (SELECT DISTINCT firstseen FROM opensky_with_times WHERE firstseen IS NOT NULL) t
        JOIN lockdown_periods_parsed p ON t.firstseen >= p.start_ts AND t.firstseen <= p.end_ts
    ) WHERE rn = 1
)
SELECT
    r.origin, r.destination,
    CAST(epoch(r.lastseen) AS BIGINT) - CAST(epoch(r.firstseen) AS BIGINT) AS time_difference,
    r.typecode, r.firstseen, r.filename,
    coalesce(r.firstseen >= TIMESTAMP '2020-01-17 00:00:00' AND r.firstseen <= TIMESTAMP '2022-05-30 00:00:00', false) AS is_during_covid,
    coalesce(w.lockdown_name, '') AS lockdown_name
FROM opensky_with_times r
LEFT JOIN winner w ON r.firstseen = w.firstseen
