SELECT origin, destination, count(*) AS count FROM clean_opensky_flights GROUP BY origin, destination
