-- All departure and arrival delays per route, year and cohort.
SELECT origin, destination, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       list(delay_departure) FILTER (WHERE delay_departure IS NOT NULL) AS departure_delays,
       list(delay_arrival) FILTER (WHERE delay_arrival IS NOT NULL) AS arrival_delays
FROM clean_eurocontrol_flights GROUP BY ALL
