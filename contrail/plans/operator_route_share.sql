WITH o AS (
    SELECT origin, destination, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
           ac_operator AS operator, count(*) AS flights
    FROM eurocontrol_with_delays WHERE actual_departure IS NOT NULL GROUP BY ALL
)
SELECT *, sum(flights) OVER (PARTITION BY origin, destination, year, is_during_covid) AS route_flights,
       flights / sum(flights) OVER (PARTITION BY origin, destination, year, is_during_covid) AS share
FROM o
