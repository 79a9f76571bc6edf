-- Period calendar with both bounds at 00:00.
SELECT lockdown_name,
       strptime(start_date, '%d/%m/%Y') AS start_ts,
       strptime(end_date, '%d/%m/%Y') AS end_ts
FROM lockdown_periods
