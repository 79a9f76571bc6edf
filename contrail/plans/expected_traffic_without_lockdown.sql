WITH counts AS (
    SELECT origin, destination, year(firstseen) * 12 + month(firstseen) - 1 AS nr, count(*) AS flights
    FROM opensky_with_times WHERE firstseen IS NOT NULL GROUP BY ALL
), past AS (
    SELECT r.origin, r.destination, m.nr, coalesce(c.flights, 0) AS flights,
        cos(2 * pi() * (m.nr % 12 + 1) / 12) AS c, sin(2 * pi() * (m.nr % 12 + 1) / 12) AS s
    FROM (SELECT DISTINCT origin, destination FROM counts WHERE nr BETWEEN 2019 * 12 AND 2020 * 12 + 1) r
    CROSS JOIN (SELECT unnest(generate_series(2019 * 12, 2020 * 12 + 1)) AS nr) m
    LEFT JOIN counts c ON c.origin = r.origin AND c.destination = r.destination AND c.nr = m.nr
), sums AS (
    SELECT origin, destination, avg(flights) AS my, avg(c) AS mc, avg(s) AS ms, var_pop(c) AS cc, var_pop(s) AS ss,
        covar_pop(c, s) AS cs, covar_pop(c, flights) AS cy, covar_pop(s, flights) AS sy
    FROM past GROUP BY ALL
), fits AS (
    SELECT origin, destination, my, mc, ms, (cy * ss - sy * cs) / (cc * ss - cs * cs) AS b, (sy * cc - cy * cs) / (cc * ss - cs * cs) AS c
    FROM sums
), days AS (
    SELECT DISTINCT unnest(generate_series(start_ts, end_ts, INTERVAL 1 DAY)) AS day FROM lockdown_periods_parsed
), locked AS (
    SELECT year(day) * 12 + month(day) - 1 AS nr, count(*) AS days FROM days GROUP BY ALL
), forecasts AS (
    SELECT f.origin, f.destination, m.nr, greatest(0, my + b * (cos(2 * pi() * (m.nr % 12 + 1) / 12) - mc)
        + c * (sin(2 * pi() * (m.nr % 12 + 1) / 12) - ms)) AS expected
    FROM fits f CROSS JOIN (SELECT unnest(generate_series(2020 * 12 + 2, 2022 * 12 + 10)) AS nr) m
)
SELECT f.origin, f.destination, CAST(f.nr // 12 AS INTEGER) AS year, CAST(f.nr % 12 + 1 AS INTEGER) AS month,
    coalesce(n.flights, 0) AS flights, round(expected, 6) AS expected_flights,
    round(expected - coalesce(n.flights, 0), 6) AS lost_flights, CAST(coalesce(l.days, 0) AS INTEGER) AS lockdown_days
FROM forecasts f
LEFT JOIN counts n ON n.origin = f.origin AND n.destination = f.destination AND n.nr = f.nr
LEFT JOIN locked l ON l.nr = f.nr
