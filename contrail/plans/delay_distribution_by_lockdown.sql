WITH inside AS (
    SELECT DISTINCT e.actual_departure
    FROM clean_eurocontrol_flights e
    JOIN lockdown_periods_parsed p ON e.actual_departure >= p.start_ts AND e.actual_departure <= p.end_ts
), tagged AS (
    SELECT e.*, i.actual_departure IS NOT NULL AS in_lockdown
    FROM clean_eurocontrol_flights e LEFT JOIN inside i ON e.actual_departure = i.actual_departure
)
SELECT origin, destination, in_lockdown, count(*) AS flights,
       count(*) FILTER (WHERE delay_departure < 0) AS early,
       count(*) FILTER (WHERE delay_departure >= 0 AND delay_departure < 900) AS within_15,
       count(*) FILTER (WHERE delay_departure >= 900 AND delay_departure < 3600) AS from_15_to_60,
       count(*) FILTER (WHERE delay_departure >= 3600) AS over_60,
       count(*) FILTER (WHERE delay_departure IS NULL) AS unknown
FROM tagged GROUP BY origin, destination, in_lockdown
