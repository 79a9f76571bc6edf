WITH agg AS (
    SELECT lockdown_name, count(*) AS flights, avg(time_difference) AS avg_time_difference
    FROM clean_opensky_flights WHERE lockdown_name <> '' GROUP BY lockdown_name
), p AS (
    SELECT lockdown_name, CAST(start_ts AS DATE) AS start_date, CAST(end_ts AS DATE) AS end_date,
           CAST(date_diff('day', start_ts, end_ts) + 1 AS INTEGER) AS days
    FROM lockdown_periods_parsed
)
SELECT p.lockdown_name, p.start_date, p.end_date, p.days,
       coalesce(a.flights, 0) AS flights,
       CAST(coalesce(a.flights, 0) AS DOUBLE) / p.days AS flights_per_day,
       a.avg_time_difference
FROM p LEFT JOIN agg a ON a.lockdown_name = p.lockdown_name
