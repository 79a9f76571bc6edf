SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       min(time_difference) AS min_duration, max(time_difference) AS max_duration
FROM clean_opensky_flights
GROUP BY ALL
