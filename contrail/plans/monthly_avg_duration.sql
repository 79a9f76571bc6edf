SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, CAST(month(firstseen) AS INTEGER) AS month,
       avg(time_difference) AS avg_time_difference
FROM clean_opensky_flights
WHERE origin = 'EHAM'
  AND destination IN ('LFPG', 'EGLL', 'EIDW', 'EKCH', 'EDDM', 'LEBL', 'EDDF', 'LEMD', 'LIRF', 'ESSA')
  AND time_difference < 64800
GROUP BY ALL
