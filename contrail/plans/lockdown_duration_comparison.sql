SELECT origin, destination,
       avg(time_difference) FILTER (WHERE lockdown_name <> '') AS avg_duration_lockdown,
       avg(time_difference) FILTER (WHERE lockdown_name = '') AS avg_duration_non_lockdown
FROM clean_opensky_flights
GROUP BY origin, destination
HAVING count(*) FILTER (WHERE lockdown_name <> '') > 0 AND count(*) FILTER (WHERE lockdown_name = '') > 0
