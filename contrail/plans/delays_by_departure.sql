SELECT origin, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       avg(delay_departure) AS avg_delay_departure, avg(delay_arrival) AS avg_delay_destination,
       avg(delay_departure + delay_arrival) AS avg_total_delay
FROM clean_eurocontrol_flights GROUP BY ALL
