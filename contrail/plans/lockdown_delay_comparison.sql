WITH inside AS (
    SELECT DISTINCT e.actual_departure
    FROM clean_eurocontrol_flights e
    JOIN lockdown_periods_parsed p ON e.actual_departure >= p.start_ts AND e.actual_departure <= p.end_ts
), tagged AS (
    SELECT e.*, i.actual_departure IS NOT NULL AS inside
    FROM clean_eurocontrol_flights e LEFT JOIN inside i ON e.actual_departure = i.actual_departure
)
SELECT origin, destination,
       count(*) FILTER (WHERE inside) AS flights_lockdown,
       count(*) FILTER (WHERE NOT inside) AS flights_other,
       avg(delay_departure) FILTER (WHERE inside) AS avg_delay_departure_lockdown,
       avg(delay_departure) FILTER (WHERE NOT inside) AS avg_delay_departure_other,
       avg(delay_arrival) FILTER (WHERE inside) AS avg_delay_arrival_lockdown,
       avg(delay_arrival) FILTER (WHERE NOT inside) AS avg_delay_arrival_other
FROM tagged GROUP BY origin, destination
HAVING count(*) FILTER (WHERE inside) > 0 AND count(*) FILTER (WHERE NOT inside) > 0
