SELECT origin, CAST(year(actual_departure) AS INTEGER) AS year, CAST(month(actual_departure) AS INTEGER) AS month,
       count(*) AS flights, avg(delay_departure) AS avg_delay_departure, avg(delay_arrival) AS avg_delay_arrival
FROM clean_eurocontrol_flights WHERE actual_departure IS NOT NULL GROUP BY ALL
