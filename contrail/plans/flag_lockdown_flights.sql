SELECT *, lockdown_name <> '' AS lockdown_period FROM clean_opensky_flights
