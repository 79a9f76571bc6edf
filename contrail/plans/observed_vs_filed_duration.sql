WITH o AS (
    SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
           count(*) AS observed_flights, avg(time_difference) AS avg_observed_duration
    FROM clean_opensky_flights WHERE time_difference < 64800 GROUP BY ALL
), f AS (
    SELECT origin, destination, CAST(year(actual_departure) AS INTEGER) AS year,
           CAST(month(actual_departure) AS INTEGER) AS month,
           count(*) AS filed_flights, avg(filed_time_difference) AS avg_filed_duration,
           avg(filed_time_difference + delay_arrival - delay_departure) AS avg_elapsed_duration
    FROM clean_eurocontrol_flights GROUP BY ALL
)
SELECT o.origin, o.destination, o.year, o.month, o.observed_flights, o.avg_observed_duration,
       f.filed_flights, f.avg_filed_duration, f.avg_elapsed_duration
FROM o JOIN f ON o.origin = f.origin AND o.destination = f.destination AND o.year = f.year AND o.month = f.month
