SELECT * FROM clean_opensky_flights
ORDER BY origin NULLS FIRST, destination NULLS FIRST, time_difference NULLS FIRST, typecode NULLS FIRST,
         firstseen NULLS FIRST, filename NULLS FIRST, is_during_covid NULLS FIRST, lockdown_name NULLS FIRST
LIMIT 10
