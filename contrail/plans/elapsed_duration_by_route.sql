SELECT origin, destination, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       count(*) AS flights,
       avg(filed_time_difference + delay_arrival - delay_departure) AS avg_elapsed_duration,
       avg(filed_time_difference) AS avg_filed_duration
FROM clean_eurocontrol_flights GROUP BY ALL
