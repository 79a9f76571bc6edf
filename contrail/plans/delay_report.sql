-- The four yearly delay reports stacked; keys a report does not use are NULL.
SELECT origin, CAST(NULL AS VARCHAR) AS destination, CAST(NULL AS VARCHAR) AS typecode, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       avg(delay_departure) AS avg_delay_departure, avg(delay_arrival) AS avg_delay_destination,
       avg(delay_departure + delay_arrival) AS avg_total_delay, avg(filed_time_difference) AS avg_filed_duration,
       avg(filed_time_difference + delay_departure + delay_arrival) AS avg_actual_duration,
       'departure' AS report
FROM clean_eurocontrol_flights GROUP BY origin, CAST(year(actual_departure) AS INTEGER), is_during_covid
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS origin, destination, CAST(NULL AS VARCHAR) AS typecode, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       avg(delay_departure) AS avg_delay_departure, avg(delay_arrival) AS avg_delay_destination,
       avg(delay_departure + delay_arrival) AS avg_total_delay, avg(filed_time_difference) AS avg_filed_duration,
       avg(filed_time_difference + delay_departure + delay_arrival) AS avg_actual_duration,
       'destination' AS report
FROM clean_eurocontrol_flights GROUP BY destination, CAST(year(actual_departure) AS INTEGER), is_during_covid
UNION ALL
SELECT origin, destination, CAST(NULL AS VARCHAR) AS typecode, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       avg(delay_departure) AS avg_delay_departure, avg(delay_arrival) AS avg_delay_destination,
       avg(delay_departure + delay_arrival) AS avg_total_delay, avg(filed_time_difference) AS avg_filed_duration,
       avg(filed_time_difference + delay_departure + delay_arrival) AS avg_actual_duration,
       'routes' AS report
FROM clean_eurocontrol_flights GROUP BY origin, destination, CAST(year(actual_departure) AS INTEGER), is_during_covid
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS origin, CAST(NULL AS VARCHAR) AS destination, typecode, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       avg(delay_departure) AS avg_delay_departure, avg(delay_arrival) AS avg_delay_destination,
       avg(delay_departure + delay_arrival) AS avg_total_delay, avg(filed_time_difference) AS avg_filed_duration,
       avg(filed_time_difference + delay_departure + delay_arrival) AS avg_actual_duration,
       'aircraft' AS report
FROM clean_eurocontrol_flights GROUP BY typecode, CAST(year(actual_departure) AS INTEGER), is_during_covid
