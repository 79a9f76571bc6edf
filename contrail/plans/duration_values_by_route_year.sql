-- All flight times below the cap per route and year.
SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS year, list(time_difference) AS durations
FROM clean_opensky_flights WHERE time_difference < 64800 GROUP BY ALL
